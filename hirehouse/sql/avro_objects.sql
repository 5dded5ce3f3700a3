-- The Avro files of the storage listing, with the folder, table and date that their names give.
SELECT
    bucket_name, object_name, size_bytes,
    regexp_extract(object_name, '(?s)^(.*)/', 1) AS folder,
    regexp_extract(object_name, '([^/]*)\.avro$', 1) AS stem,
    try_cast(
        array_to_string(regexp_extract_all(regexp_extract(stem, '_(\d{8})$', 1), '^\d{4}|\d\d'), '-') AS DATE
    ) AS named_date,
    CASE WHEN named_date >= DATE '0001-01-01' THEN named_date END AS load_date,
    if(load_date IS NULL, stem, stem[:-10]) AS table_name
FROM bucket_objects
WHERE ends_with(object_name, '.avro')
