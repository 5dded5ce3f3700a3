-- The stage history as staging leaves it: text cleaned and times cut to whole seconds.
SELECT * REPLACE (
    CASE WHEN stage_in_name NOT IN ('', 'nan', 'None') THEN stage_in_name END AS stage_in_name,
    CASE WHEN next_stage_name NOT IN ('', 'nan', 'None') THEN next_stage_name END AS next_stage_name,
    CASE WHEN note NOT IN ('', 'nan', 'None') THEN note END AS note,
    strftime(stage_in_time, '%Y-%m-%dT%H:%M:%S')::TIMESTAMP AS stage_in_time,
    strftime(next_stage_time, '%Y-%m-%dT%H:%M:%S')::TIMESTAMP AS next_stage_time
)
FROM applyfor
