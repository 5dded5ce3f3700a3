-- The completed seconds and days until the stored next stage.
SELECT
    apply_id, stage_in_time, next_stage_time,
    (epoch_us(next_stage_time) - epoch_us(stage_in_time)) // 1000000 AS seconds,
    (epoch_us(next_stage_time) - epoch_us(stage_in_time)) // 86400000000 AS days
FROM applyfor
