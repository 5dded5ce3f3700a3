-- The snapshot files of the storage listing.
-- uses: avro_objects
SELECT
    bucket_name, object_name, size_bytes, split_part(object_name, '/', 2) AS layer, table_name, load_date,
    coalesce(load_date = DATE '2024-01-31', false) AS is_run_date,
    coalesce(load_date = max(load_date) OVER (PARTITION BY bucket_name, folder, table_name), false) AS is_newest
FROM avro_objects
WHERE starts_with(object_name, 'data/staging/') OR starts_with(object_name, 'data/dwh/')
