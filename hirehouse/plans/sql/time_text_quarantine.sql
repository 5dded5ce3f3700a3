-- The verdict on the time of each logged query.
-- uses: readable_times
SELECT
    query_id, user_id, query_time AS raw_time, parsed AS parsed_time,
    CASE
        WHEN parsed IS NOT NULL THEN 'ok'
        WHEN query_time NOT IN ('', 'nan', 'None') THEN 'unreadable'
        ELSE 'missing'
    END AS verdict
FROM query_log LEFT JOIN readable_times ON time_text = query_time
