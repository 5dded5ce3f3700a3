-- The null, erased, look-alike and other values of each text column.
-- uses: source_columns, source_values
WITH kinds AS (
    SELECT table_name, column_name, CASE
        WHEN content IS NULL THEN 'null'
        WHEN content IN ('', 'nan', 'None') THEN 'erased'
        WHEN translate(trim(content, ' '), 'AELNOU', 'aelnou') IN ('', 'nan', 'none', 'null', 'n/a') THEN 'lookalike'
        ELSE 'other'
    END AS kind
    FROM source_values
)
SELECT
    table_name, column_name,
    count(*) FILTER (kind = 'null') AS null_count,
    count(*) FILTER (kind = 'erased') AS erased_count,
    count(*) FILTER (kind = 'lookalike') AS lookalike_count,
    count(*) FILTER (kind = 'other') AS other_count
FROM source_columns LEFT JOIN kinds USING (table_name, column_name)
WHERE data_type = 'VARCHAR'
GROUP BY table_name, column_name
