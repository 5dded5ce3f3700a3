-- The missing and unmatched values of each reference.
-- uses: source_values
WITH checked(table_name, column_name, target, target_column) AS (
    VALUES
        ('applyfor', 'candidate_id', 'candidates', 'candidate_id'),
        ('applyfor', 'opening_id', 'job_description', 'opening_id'),
        ('person_in_charge', 'opening_id', 'job_description', 'opening_id'),
        ('person_in_charge', 'employee_code', 'employee', 'employee_code'),
        ('employee', 'department_id', 'department', 'department_id'),
        ('job_description', 'department_id', 'department', 'department_id'),
        ('candidates', 'assign_username', 'employee', 'username')
),
referring AS (SELECT *, coalesce(content NOT IN ('', 'nan', 'None'), false) AS filled FROM source_values),
known AS (SELECT DISTINCT table_name AS target, column_name AS target_column, content, true AS found FROM source_values)
SELECT
    table_name, column_name,
    count(filled) AS row_count,
    count(*) FILTER (NOT filled) AS missing_rows,
    count(*) FILTER (filled AND found IS NULL) AS orphan_rows,
    count(DISTINCT content) FILTER (filled AND found IS NULL) AS orphan_values
FROM checked LEFT JOIN referring USING (table_name, column_name) LEFT JOIN known USING (target, target_column, content)
GROUP BY table_name, column_name
