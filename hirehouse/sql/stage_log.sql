-- The stage log before its text is cleaned, with the apply_id of each row.
SELECT
    candidate_id, opening_id, stage_in_name, stage_in_time,
    lead(stage_in_name) OVER later AS stage_out_name,
    lead(stage_in_time) OVER later AS stage_out_time,
    note, apply_id,
    CASE WHEN stage_in_name IS NOT NULL AND stage_out_name IS NOT NULL
        THEN (epoch_us(stage_out_time) - epoch_us(stage_in_time)) / 86400e6 END AS time_to_respond_minutes,
    coalesce(stage_out_time <= stage_in_time + INTERVAL 5 DAYS, false) AS check_sla_on_time
FROM applyfor
WINDOW later AS (PARTITION BY candidate_id, opening_id ORDER BY stage_in_time, apply_id, stage_in_name, note)
