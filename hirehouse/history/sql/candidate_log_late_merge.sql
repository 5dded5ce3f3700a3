-- The stage log of all rows.
-- uses: stage_log
SELECT * EXCLUDE (apply_id) REPLACE (
    CASE WHEN stage_in_name NOT IN ('', 'nan', 'None') THEN stage_in_name END AS stage_in_name,
    CASE WHEN stage_out_name NOT IN ('', 'nan', 'None') THEN stage_out_name END AS stage_out_name,
    CASE WHEN note NOT IN ('', 'nan', 'None') THEN note END AS note
)
FROM stage_log
