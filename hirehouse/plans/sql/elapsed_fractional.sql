-- The fractional seconds and days until the stored next stage.
SELECT
    apply_id, stage_in_time, next_stage_time,
    (epoch_us(next_stage_time) - epoch_us(stage_in_time)) / 1e6 AS seconds,
    (epoch_us(next_stage_time) - epoch_us(stage_in_time)) / 86400e6 AS days
FROM applyfor
