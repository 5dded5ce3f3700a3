-- The stage history in the export encoding.
SELECT * REPLACE (
    CASE WHEN stage_in_name NOT IN ('', 'nan', 'None') THEN stage_in_name END AS stage_in_name,
    epoch_us(stage_in_time) AS stage_in_time,
    CASE WHEN next_stage_name NOT IN ('', 'nan', 'None') THEN next_stage_name END AS next_stage_name,
    epoch_us(next_stage_time) AS next_stage_time,
    CASE WHEN note NOT IN ('', 'nan', 'None') THEN note END AS note,
    epoch_us(recorded_at) AS recorded_at
)
FROM applyfor
