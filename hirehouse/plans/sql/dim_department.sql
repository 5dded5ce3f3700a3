-- The department dimension.
SELECT * REPLACE (
    CASE WHEN department_name NOT IN ('', 'nan', 'None') THEN department_name END AS department_name
)
FROM department
