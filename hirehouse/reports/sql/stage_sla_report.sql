-- The service level by month and stage.
-- uses: stage_log
SELECT
    date_trunc('month', stage_in_time)::DATE AS month,
    CASE WHEN stage_in_name NOT IN ('', 'nan', 'None') THEN stage_in_name END AS stage_in_name,
    count(*) AS row_count,
    count(stage_out_time - stage_in_time) AS moved_on,
    count(*) FILTER (check_sla_on_time) AS on_time,
    on_time / nullif(moved_on, 0) AS on_time_rate,
    avg(time_to_respond_minutes) AS avg_days
FROM stage_log
GROUP BY 1, 2
