-- Whether the stored next stage came within five days.
SELECT
    apply_id, stage_in_time, next_stage_time,
    coalesce(next_stage_time <= stage_in_time + INTERVAL 5 DAYS, false) AS on_time,
    coalesce(next_stage_time < stage_in_time + INTERVAL '5 days 1 second', false) AS on_time_in_whole_seconds
FROM applyfor
