-- The openings with every value as text.
SELECT COLUMNS(*)::VARCHAR
FROM (
    SELECT * REPLACE (
        to_json(skills) AS skills, to_json(salary) AS salary, make_timestamp(epoch_us(created_at)) AS created_at
    )
    FROM job_description
)
