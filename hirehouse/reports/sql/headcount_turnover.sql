-- Headcount, joiners and leavers by department and month.
SELECT
    department_id, month,
    count(DISTINCT employee_code) FILTER (
        onboard_date <= last_day(month) AND (quit_date IS NULL OR quit_date > last_day(month))
    ) AS headcount,
    count(DISTINCT employee_code) FILTER (onboard_date BETWEEN month AND last_day(month)) AS joiners,
    count(DISTINCT employee_code) FILTER (quit_date BETWEEN month AND last_day(month)) AS leavers,
    leavers / nullif(headcount, 0) AS turnover
FROM (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM employee
    WHERE employee_code NOT IN ('', 'nan', 'None') AND onboard_date IS NOT NULL
        AND (quit_date IS NULL OR quit_date >= onboard_date)
)
GROUP BY department_id, month
