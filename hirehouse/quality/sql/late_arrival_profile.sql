-- How late each day's stage rows arrived.
SELECT
    recorded_at::DATE AS arrival_date,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS unknown_rows,
    count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day,
    count(*) FILTER (delay > 432000) AS over_five_days,
    max(delay) AS max_delay_seconds
FROM (SELECT recorded_at, (epoch_us(recorded_at) - epoch_us(stage_in_time)) / 1e6 AS delay FROM applyfor)
GROUP BY arrival_date
