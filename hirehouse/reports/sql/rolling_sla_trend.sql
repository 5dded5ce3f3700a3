-- Each department's on-time moves over a moving 28 days.
-- uses: moves
WITH daily AS (
    SELECT department_id, next_time::DATE AS day, count(*) AS made, count(*) FILTER (micros <= 432e9) AS on_time
    FROM moves
    GROUP BY ALL
)
SELECT
    today.department_id, today.day, today.made AS moves,
    sum(recent.made)::BIGINT AS moves_28d, sum(recent.on_time)::BIGINT AS on_time_28d,
    on_time_28d / moves_28d AS rate_28d
FROM daily AS today
JOIN daily AS recent
    ON recent.department_id IS NOT DISTINCT FROM today.department_id AND today.day - recent.day BETWEEN 0 AND 27
GROUP BY 1, 2, 3
