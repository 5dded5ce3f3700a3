-- The Avro type of each source column and whether it holds a missing value. A numeric NaN reads as 'nan'.
-- uses: source_columns, source_values
SELECT
    table_name, column_name, position,
    CASE
        WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'long'
        WHEN data_type IN ('FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%)' THEN 'double'
        WHEN data_type = 'BOOLEAN' THEN 'boolean'
        ELSE 'string'
    END AS avro_type,
    coalesce(missing, false) AS nullable
FROM source_columns
LEFT JOIN (
    SELECT table_name, column_name, bool_or(content IS NULL OR content IN ('', 'nan', 'None')) AS missing
    FROM source_values
    GROUP BY ALL
) USING (table_name, column_name)
