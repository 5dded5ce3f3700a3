-- The snapshots under half the size of the last non-empty one before.
-- uses: avro_objects
SELECT
    bucket_name, later.object_name, later.size_bytes, split_part(folder, '/', 2) AS layer, table_name, later.load_date,
    arg_max(earlier.size_bytes, earlier.load_date) AS previous_bytes
FROM avro_objects AS later JOIN avro_objects AS earlier USING (bucket_name, folder, table_name)
WHERE regexp_matches(later.object_name, '^data/(staging|dwh)/')
    AND earlier.load_date < later.load_date AND earlier.size_bytes > 0
GROUP BY ALL
HAVING 2 * later.size_bytes < previous_bytes
