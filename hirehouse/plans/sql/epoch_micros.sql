-- The times of each stage row as microseconds since 1970.
SELECT
    apply_id, stage_in_time, next_stage_time,
    epoch_us(stage_in_time) AS stage_in_micros,
    epoch_us(next_stage_time) AS next_stage_micros
FROM applyfor
