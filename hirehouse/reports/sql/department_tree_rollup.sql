-- The units, staff and open positions of each department's subtree.
WITH RECURSIVE subtree(root, unit) AS (
    SELECT department_id, department_id FROM department WHERE department_id IS NOT NULL
    UNION
    SELECT root, department_id FROM subtree JOIN department ON parent_department_id = unit
    WHERE department_id IS NOT NULL
)
SELECT root AS department_id, units, coalesce(staff, 0) AS staff, coalesce(open_openings, 0) AS open_openings
FROM (SELECT root, count(*) AS units FROM subtree GROUP BY root)
LEFT JOIN (
    SELECT root, count(DISTINCT employee_code) AS staff
    FROM subtree JOIN employee ON department_id = unit
    WHERE employee_code NOT IN ('', 'nan', 'None')
        AND onboard_date <= DATE '2024-02-01' AND (quit_date IS NULL OR quit_date > DATE '2024-02-01')
    GROUP BY root
) USING (root)
LEFT JOIN (
    SELECT root, count(DISTINCT opening_id) AS open_openings
    FROM subtree JOIN job_description ON department_id = unit
    WHERE status IN (10, 7)
    GROUP BY root
) USING (root)
