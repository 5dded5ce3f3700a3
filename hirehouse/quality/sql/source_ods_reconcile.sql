-- The rows of each candidate that only the source or only the newest stored copy holds.
WITH staged AS (
    SELECT
        candidate_id,
        CASE WHEN candidate_name NOT IN ('', 'nan', 'None') THEN candidate_name END AS candidate_name,
        CASE WHEN status NOT IN ('', 'nan', 'None') THEN status END AS status,
        strftime(last_time_stage, '%Y-%m-%dT%H:%M:%S') AS last_time_stage,
        CASE WHEN source NOT IN ('', 'nan', 'None') THEN source END AS source,
        CASE WHEN assign_username NOT IN ('', 'nan', 'None') THEN assign_username END AS assign_username,
        CASE WHEN reason NOT IN ('', 'nan', 'None') THEN reason END AS reason,
        CASE WHEN apply_date NOT IN ('', 'nan', 'None') THEN apply_date END AS apply_date
    FROM candidates
),
newest AS (SELECT * EXCLUDE (load_date) FROM ods_candidates QUALIFY load_date = max(load_date) OVER ())
SELECT candidate_id, count(*) FILTER (in_source) AS only_in_source, count(*) FILTER (NOT in_source) AS only_in_snapshot
FROM (
    SELECT candidate_id, true AS in_source FROM (FROM staged EXCEPT ALL FROM newest)
    UNION ALL
    SELECT candidate_id, false FROM (FROM newest EXCEPT ALL FROM staged)
)
GROUP BY candidate_id
