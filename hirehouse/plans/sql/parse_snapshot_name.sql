-- Each Avro file with the table and date of its dated folder, or else of its own name.
-- uses: avro_objects
SELECT
    bucket_name, object_name,
    if(folder_date IS NULL, table_name, split_part(folder, '/', -2)) AS table_name,
    coalesce(folder_date, load_date) AS load_date
FROM (
    SELECT *, try_cast(regexp_extract(folder, '[^/]/load_date=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS folder_date
    FROM avro_objects
)
