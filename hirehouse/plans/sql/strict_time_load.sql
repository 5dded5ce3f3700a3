-- The outcome of loading each table that holds times as text, refusing unreadable ones.
-- uses: readable_times
WITH time_values AS (
    SELECT 'candidates' AS table_name, row_number() OVER () AS row_id, [apply_date] AS texts FROM candidates
    UNION ALL SELECT 'query_log', row_number() OVER (), [query_time] FROM query_log
    UNION ALL SELECT 'ods_job_description', row_number() OVER (), [start_date, end_date] FROM ods_job_description
),
judged AS (
    SELECT *, time_text NOT IN ('', 'nan', 'None') AND parsed IS NULL AS bad
    FROM (SELECT table_name, row_id, unnest(texts) AS time_text FROM time_values)
    LEFT JOIN readable_times USING (time_text)
),
counted AS (
    SELECT
        table_name, count(DISTINCT row_id) AS all_rows,
        count(DISTINCT row_id) FILTER (bad) AS bad_rows, min(time_text) FILTER (bad) AS first_bad_value
    FROM (SELECT unnest(['candidates', 'query_log', 'ods_job_description']) AS table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT
    table_name, if(bad_rows = 0, 'loaded', 'failed') AS outcome, bad_rows, first_bad_value,
    if(bad_rows = 0, all_rows, 0) AS rows_loaded
FROM counted
