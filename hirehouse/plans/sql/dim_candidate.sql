-- The candidate dimension.
-- uses: readable_times
SELECT
    candidate_id,
    CASE WHEN candidate_name NOT IN ('', 'nan', 'None') THEN candidate_name END AS candidate_name,
    CASE WHEN status NOT IN ('', 'nan', 'None') THEN status END AS status,
    last_time_stage,
    CASE WHEN source NOT IN ('', 'nan', 'None') THEN source END AS source,
    CASE WHEN assign_username NOT IN ('', 'nan', 'None') THEN assign_username END AS assign_username,
    CASE WHEN reason NOT IN ('', 'nan', 'None') THEN reason END AS reason,
    parsed AS apply_date
FROM candidates LEFT JOIN readable_times ON time_text = apply_date
