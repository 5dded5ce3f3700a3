-- The openings dimension.
SELECT
    opening_id,
    CASE WHEN position_name NOT IN ('', 'nan', 'None') THEN position_name END AS position_name,
    CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status,
    num_positions,
    start_date::TIMESTAMP AS start_date,
    end_date::TIMESTAMP AS end_date
FROM job_description
