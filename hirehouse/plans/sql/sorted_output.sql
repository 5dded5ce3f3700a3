-- The scorecard before cleaning, in opening order.
-- uses: opening_counts
SELECT
    employee_code, opening_id, status, num_positions, DATE '2024-02-01' AS snapshot_date,
    total_uv, total_hired, total_offered, total_sla_on_time,
    TIMESTAMP '2024-02-01' AS created_dt, created_dt AS updated_dt
FROM person_in_charge LEFT JOIN job_description USING (opening_id) LEFT JOIN opening_counts USING (opening_id)
ORDER BY opening_id NULLS LAST
