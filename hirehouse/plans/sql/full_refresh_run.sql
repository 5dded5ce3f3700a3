-- The rows of every table in each layer after a full refresh.
-- uses: model_sizes
WITH source_sizes AS (
    SELECT 'applyfor' AS table_name, count(*) AS row_count FROM applyfor
    UNION ALL SELECT 'candidates', count(*) FROM candidates
    UNION ALL SELECT 'job_description', count(*) FROM job_description
    UNION ALL SELECT 'person_in_charge', count(*) FROM person_in_charge
    UNION ALL SELECT 'employee', count(*) FROM employee
    UNION ALL SELECT 'department', count(*) FROM department
    UNION ALL SELECT 'query_log', count(*) FROM query_log
)
SELECT unnest(['staging', 'ods']) AS layer, * FROM source_sizes WHERE row_count > 0
UNION ALL
SELECT unnest(['export', 'warehouse']), * FROM model_sizes
