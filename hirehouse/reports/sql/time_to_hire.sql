-- The days from first entry to hire, by department and month.
-- uses: entries, opening_departments
SELECT
    department_id, date_trunc('month', hired_at)::DATE AS month,
    count(*) AS hires, avg(days) AS avg_days, median(days) AS median_days, max(days) AS max_days
FROM (
    SELECT
        opening_id, min(stage_in_time) FILTER (stage_in_name = 'Hired') AS hired_at,
        (epoch_us(hired_at) - epoch_us(min(stage_in_time))) / 86400e6 AS days
    FROM entries
    GROUP BY candidate_id, opening_id
)
LEFT JOIN opening_departments USING (opening_id)
WHERE hired_at IS NOT NULL
GROUP BY department_id, month
