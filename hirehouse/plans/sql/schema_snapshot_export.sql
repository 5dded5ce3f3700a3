-- The rows and nulls of every staged column.
-- uses: source_values, source_columns
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (content IS NULL OR (content IN ('', 'nan', 'None') AND data_type = 'VARCHAR')) AS null_count
FROM source_values JOIN source_columns USING (table_name, column_name)
GROUP BY table_name, column_name
