-- The snapshots older than five weeks that are not the last non-empty one of their month.
-- uses: avro_objects
SELECT
    bucket_name, object_name, size_bytes, split_part(folder, '/', 2) AS layer, table_name, load_date,
    max(load_date) FILTER (size_bytes > 0) OVER (
        PARTITION BY bucket_name, folder, table_name, year(load_date), month(load_date)
    ) AS kept_instead
FROM avro_objects
WHERE regexp_matches(object_name, '^data/(staging|dwh)/')
QUALIFY DATE '2024-02-01' - load_date > 35 AND load_date IS DISTINCT FROM kept_instead
