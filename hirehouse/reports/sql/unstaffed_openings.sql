-- The open positions without an employed recruiter.
-- uses: assignments, opening_counts
SELECT opening_id, count(employee_code) AS assigned, coalesce(max(total_uv), 0) AS applicants
FROM (SELECT DISTINCT opening_id FROM job_description WHERE status IN (10, 7) AND opening_id IS NOT NULL)
ANTI JOIN (
    SELECT opening_id FROM assignments JOIN employee USING (employee_code)
    WHERE onboard_date <= DATE '2024-02-01' AND (quit_date IS NULL OR quit_date > DATE '2024-02-01')
) USING (opening_id)
LEFT JOIN assignments USING (opening_id)
LEFT JOIN opening_counts USING (opening_id)
GROUP BY opening_id
