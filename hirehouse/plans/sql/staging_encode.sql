-- The openings in the staging encoding.
SELECT * REPLACE (
    CASE WHEN position_name NOT IN ('', 'nan', 'None') THEN position_name END AS position_name,
    status::BIGINT AS status,
    start_date::VARCHAR AS start_date,
    end_date::VARCHAR AS end_date,
    budget::DOUBLE AS budget,
    to_json(skills)::VARCHAR AS skills,
    to_json(salary)::VARCHAR AS salary,
    CASE WHEN description NOT IN ('', 'nan', 'None') THEN description END AS description,
    strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S') AS created_at
)
FROM job_description
