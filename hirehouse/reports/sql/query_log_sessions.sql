-- The working sessions of each account.
-- uses: readable_times
WITH moments AS (
    SELECT
        user_id, parsed, count(*) AS logged,
        coalesce(parsed > lag(parsed) OVER (PARTITION BY user_id ORDER BY parsed) + INTERVAL 30 MINUTES, true) AS starts
    FROM (SELECT DISTINCT * FROM query_log) JOIN readable_times ON time_text = query_time
    WHERE user_id IS NOT NULL
    GROUP BY user_id, parsed
)
SELECT user_id, min(parsed) AS session_start, max(parsed) AS session_end, sum(logged)::BIGINT AS queries
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY parsed) AS session FROM moments)
GROUP BY user_id, session
