-- The times of each stage row as staged text.
SELECT
    apply_id, stage_in_time, next_stage_time,
    strftime(stage_in_time, '%Y-%m-%dT%H:%M:%S') AS stage_in_text,
    strftime(next_stage_time, '%Y-%m-%dT%H:%M:%S') AS next_stage_text
FROM applyfor
