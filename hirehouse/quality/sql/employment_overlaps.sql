-- The people with days that several of their spells cover.
SELECT
    employee_code, min(day)::DATE AS first_day, max(day)::DATE AS last_day, count(*) AS overlap_days,
    max(spells) AS most_spells
FROM (
    SELECT employee_code, day, count(*) AS spells
    FROM (
        SELECT employee_code, unnest(range(onboard_date, least(quit_date, DATE '2024-02-01'), INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT * FROM employee WHERE employee_code NOT IN ('', 'nan', 'None'))
    )
    GROUP BY ALL
)
WHERE spells > 1
GROUP BY employee_code
