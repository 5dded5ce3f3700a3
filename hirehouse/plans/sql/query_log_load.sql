-- The query log with its times parsed.
-- uses: readable_times
SELECT
    query_id,
    user_id,
    CASE WHEN query_text NOT IN ('', 'nan', 'None') THEN query_text END AS query_text,
    parsed AS query_time
FROM query_log LEFT JOIN readable_times ON time_text = query_time
