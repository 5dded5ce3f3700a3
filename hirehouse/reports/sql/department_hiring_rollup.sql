-- Hiring totals by department and status, by department, and overall.
-- uses: opening_counts
WITH jobs AS (
    SELECT
        opening_id, max(department_id) AS department_id, max(num_positions) AS num_positions,
        CASE WHEN max(status) IN (10, 7) THEN 'Open' WHEN max(status) = -1 THEN 'Closed' END AS status
    FROM job_description WHERE opening_id IS NOT NULL GROUP BY opening_id
),
totals AS (
    SELECT
        CASE grouping(department_id, status) WHEN 0 THEN 'status' WHEN 1 THEN 'department' ELSE 'total' END AS level,
        department_id, status, count(*) AS openings,
        coalesce(sum(num_positions), 0)::BIGINT AS seats,
        coalesce(sum(total_uv), 0)::BIGINT AS applicants,
        coalesce(sum(total_hired), 0)::BIGINT AS hires
    FROM jobs LEFT JOIN opening_counts USING (opening_id)
    GROUP BY ROLLUP (department_id, status)
)
SELECT level, department_id, status, department_name, openings, seats, applicants, hires
FROM totals
LEFT JOIN (
    SELECT department_id, max(department_name) AS department_name
    FROM department WHERE department_name NOT IN ('', 'nan', 'None') GROUP BY department_id
) USING (department_id)
