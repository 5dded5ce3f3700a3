-- The Kaplan-Meier curve of each waiting stage.
-- uses: entries
WITH waits AS (
    SELECT
        stage_in_name AS stage,
        coalesce(next_time < TIMESTAMP '2024-02-01', false) AS has_ended,
        (epoch_us(least(next_time, TIMESTAMP '2024-02-01')) - epoch_us(stage_in_time)) // 86400000000 AS wait_days
    FROM entries
    WHERE stage_in_time < TIMESTAMP '2024-02-01'
        AND stage IN ('Applied', 'Screen', 'Test', 'Interview', 'Offered', 'On Hold')
),
points AS (
    SELECT
        stage, wait_days::INTEGER AS wait_days,
        (SELECT count(*) FROM waits WHERE stage = point.stage AND wait_days >= point.wait_days) AS at_risk, ended
    FROM (SELECT stage, wait_days, count(*) AS ended FROM waits WHERE has_ended GROUP BY ALL) AS point
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY stage ORDER BY wait_days) AS still_waiting
FROM points
