-- The rows that one load adds to each warehouse table.
SELECT 'dim_job' AS table_name, count(*) AS row_count FROM job_description
UNION ALL SELECT 'dim_employee', count(*) FROM employee
UNION ALL SELECT 'dim_department', count(*) FROM department
UNION ALL SELECT 'dim_candidate', count(*) FROM candidates
UNION ALL SELECT 'fact_candidate_log', count(*) FROM applyfor
UNION ALL SELECT 'fact_pic_tracking', count(*) FROM person_in_charge LEFT JOIN job_description USING (opening_id)
UNION ALL SELECT 'query_log', count(*) FROM query_log
