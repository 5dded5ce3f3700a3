-- The stage rows whose stored next stage contradicts the history.
WITH checked AS (
    SELECT
        apply_id, candidate_id, opening_id, stage_in_time, next_stage_time,
        CASE WHEN stage_in_name NOT IN ('', 'nan', 'None') THEN stage_in_name END AS stage_in_name,
        CASE WHEN next_stage_name NOT IN ('', 'nan', 'None') THEN next_stage_name END AS next_stage_name
    FROM applyfor
    WHERE candidate_id IS NOT NULL AND opening_id IS NOT NULL AND stage_in_time IS NOT NULL
),
history AS (
    SELECT DISTINCT candidate_id AS candidate, opening_id AS opening, stage_in_time AS entered, stage_in_name AS stage
    FROM checked
)
SELECT apply_id, candidate_id, opening_id, stage_in_time, CASE
    WHEN next_stage_name IS NULL AND next_stage_time IS NULL THEN if(later.entered IS NULL, NULL, 'not_stored')
    WHEN next_stage_name IS NULL OR next_stage_time IS NULL THEN 'half_stored'
    WHEN next_stage_time < stage_in_time THEN 'backwards'
    WHEN named.stage IS NULL THEN 'no_such_entry'
    WHEN later.entered < next_stage_time THEN 'skips_entry'
END AS problem
FROM checked
ASOF LEFT JOIN history AS later
    ON later.candidate = candidate_id AND later.opening = opening_id AND stage_in_time < later.entered
LEFT JOIN history AS named
    ON named.candidate = candidate_id AND named.opening = opening_id
    AND named.entered = next_stage_time AND named.stage = next_stage_name
WHERE problem IS NOT NULL
