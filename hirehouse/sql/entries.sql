-- Each distinct, complete stage entry with the next entry of its application.
SELECT *, lead(stage_in_time) OVER later AS next_time, lead(stage_in_name) OVER later AS next_name
FROM (
    SELECT DISTINCT candidate_id, opening_id, stage_in_time, stage_in_name
    FROM applyfor
    WHERE candidate_id IS NOT NULL AND opening_id IS NOT NULL AND stage_in_time IS NOT NULL
        AND stage_in_name NOT IN ('', 'nan', 'None')
)
WINDOW later AS (PARTITION BY candidate_id, opening_id ORDER BY stage_in_time, stage_in_name)
