-- Each export run with the tables that it left out.
-- uses: avro_objects
WITH files AS (
    SELECT *, split_part(object_name, '/', 2) AS layer
    FROM avro_objects
    WHERE load_date IS NOT NULL AND table_name <> ''
        AND folder IN ('data/staging/hrms/' || table_name, 'data/dwh/' || table_name)
)
SELECT
    bucket_name, layer, load_date,
    count(size_bytes) AS tables_found,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    string_agg(table_name, ',' ORDER BY table_name) FILTER (size_bytes IS NULL) AS missing_tables
FROM (SELECT DISTINCT bucket_name, layer, load_date FROM files)
JOIN (SELECT DISTINCT bucket_name, layer, table_name FROM files) USING (bucket_name, layer)
LEFT JOIN (FROM files WHERE size_bytes > 0) USING (bucket_name, layer, load_date, table_name)
GROUP BY bucket_name, layer, load_date
