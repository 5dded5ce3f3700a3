-- The most openings that each recruiter ran on one day.
-- uses: assignments
WITH running AS (
    SELECT opening_id, unnest(generate_series(start_date, least(end_date, DATE '2024-02-01'), INTERVAL 1 DAY)) AS day
    FROM job_description
)
SELECT
    employee_code, max(load) AS peak_openings, first(day ORDER BY load DESC, day)::DATE AS peak_day,
    count(*) AS busy_days
FROM (
    SELECT employee_code, day, count(DISTINCT opening_id) AS load
    FROM assignments JOIN running USING (opening_id)
    GROUP BY ALL
)
GROUP BY employee_code
