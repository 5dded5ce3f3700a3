-- The applications that entered and that waited in each stage on each day.
-- uses: entries
SELECT
    day, stage,
    count(*) FILTER (stage_in_time::DATE = day) AS entered,
    count(stage_in_time) FILTER (next_time::DATE IS DISTINCT FROM day) AS waiting
FROM (
    SELECT midnight::DATE AS day, unnest(['Applied', 'Screen', 'Test', 'Interview', 'Offered', 'On Hold']) AS stage
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS days(midnight)
)
LEFT JOIN entries
    ON stage_in_name = stage AND stage_in_time::DATE <= day AND coalesce(next_time::DATE, DATE 'infinity') >= day
GROUP BY day, stage
