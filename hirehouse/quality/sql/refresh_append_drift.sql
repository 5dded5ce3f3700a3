-- The refreshed and the hourly stage log, summed per opening.
-- uses: stage_log, hourly_stage_log
SELECT
    opening_id,
    count(*) FILTER (NOT hourly) AS row_count,
    count(*) FILTER (NOT hourly AND check_sla_on_time) AS refresh_on_time,
    count(*) FILTER (hourly AND check_sla_on_time) AS append_on_time,
    count(time_to_respond_minutes) FILTER (NOT hourly) AS refresh_timed,
    count(time_to_respond_minutes) FILTER (hourly) AS append_timed,
    coalesce(sum(time_to_respond_minutes) FILTER (NOT hourly), 0) AS refresh_days,
    coalesce(sum(time_to_respond_minutes) FILTER (hourly), 0) AS append_days
FROM (SELECT *, false AS hourly FROM stage_log UNION ALL BY NAME SELECT *, true AS hourly FROM hourly_stage_log)
GROUP BY opening_id
