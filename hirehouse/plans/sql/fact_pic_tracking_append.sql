-- The scorecard after two hourly batches.
-- uses: staged_applyfor
WITH staged_counts AS (
    SELECT
        opening_id,
        count(DISTINCT candidate_id) AS total_uv,
        count(DISTINCT candidate_id) FILTER (next_stage_name = 'Hired') AS total_hired,
        count(DISTINCT candidate_id) FILTER (next_stage_name = 'Offered') AS total_offered,
        count(DISTINCT candidate_id) FILTER (
            next_stage_name IS NOT NULL AND next_stage_time <= stage_in_time + INTERVAL 5 DAYS
        ) AS total_sla_on_time
    FROM staged_applyfor
    GROUP BY opening_id
)
SELECT
    CASE WHEN employee_code NOT IN ('', 'nan', 'None') THEN employee_code END AS employee_code,
    opening_id, status, num_positions, run_time::DATE AS snapshot_date,
    total_uv, total_hired, total_offered, total_sla_on_time, run_time AS created_dt, run_time AS updated_dt
FROM (SELECT *, unnest(['2024-02-01 01:00:00', '2024-02-01 02:00:00'])::TIMESTAMP AS run_time FROM person_in_charge)
LEFT JOIN job_description USING (opening_id)
LEFT JOIN staged_counts USING (opening_id)
