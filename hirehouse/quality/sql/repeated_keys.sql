-- The ids that have several rows, and how many of those rows differ.
SELECT * FROM (
    SELECT
        'applyfor' AS table_name, apply_id::VARCHAR AS key_value, count(*) AS row_count, count(DISTINCT t) AS versions
    FROM applyfor AS t GROUP BY apply_id
    UNION ALL
    SELECT 'candidates', candidate_id::VARCHAR, count(*), count(DISTINCT t)
    FROM candidates AS t GROUP BY candidate_id
    UNION ALL
    SELECT 'job_description', opening_id::VARCHAR, count(*), count(DISTINCT t)
    FROM job_description AS t GROUP BY opening_id
    UNION ALL
    SELECT 'employee', employee_code::VARCHAR, count(*), count(DISTINCT t)
    FROM employee AS t GROUP BY employee_code
    UNION ALL
    SELECT 'department', department_id::VARCHAR, count(*), count(DISTINCT t)
    FROM department AS t GROUP BY department_id
    UNION ALL
    SELECT 'query_log', query_id::VARCHAR, count(*), count(DISTINCT t)
    FROM query_log AS t GROUP BY query_id
)
WHERE key_value IS NOT NULL AND row_count > 1
