-- The share of each month's new candidates hired within one to twelve weeks.
-- uses: readable_times
WITH starts AS (
    SELECT candidate_id, min(parsed)::DATE AS started
    FROM candidates JOIN readable_times ON time_text = apply_date
    WHERE candidate_id IS NOT NULL
    GROUP BY candidate_id
),
waits AS (
    SELECT
        started,
        min(next_stage_time::DATE - started) FILTER (next_stage_name = 'Hired' AND next_stage_time >= started) AS days
    FROM starts LEFT JOIN applyfor USING (candidate_id)
    GROUP BY candidate_id, started
)
SELECT
    date_trunc('month', started)::DATE AS cohort_month, week, count(*) AS cohort_size,
    count(*) FILTER (days < 7 * week) AS hired, hired / cohort_size AS hire_rate
FROM (SELECT *, unnest(generate_series(1, 12))::INTEGER AS week FROM waits)
GROUP BY cohort_month, week
