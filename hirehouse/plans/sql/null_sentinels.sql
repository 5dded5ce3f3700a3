-- The candidates with sentinels turned into null.
SELECT * REPLACE (
    CASE WHEN candidate_name NOT IN ('', 'nan', 'None') THEN candidate_name END AS candidate_name,
    CASE WHEN status NOT IN ('', 'nan', 'None') THEN status END AS status,
    CASE WHEN source NOT IN ('', 'nan', 'None') THEN source END AS source,
    CASE WHEN assign_username NOT IN ('', 'nan', 'None') THEN assign_username END AS assign_username,
    CASE WHEN reason NOT IN ('', 'nan', 'None') THEN reason END AS reason,
    CASE WHEN apply_date NOT IN ('', 'nan', 'None') THEN apply_date END AS apply_date,
    CASE WHEN email NOT IN ('', 'nan', 'None') THEN email END AS email,
    CASE WHEN phone NOT IN ('', 'nan', 'None') THEN phone END AS phone
)
FROM candidates
