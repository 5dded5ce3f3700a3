-- The columns of the openings that the warehouse keeps.
SELECT opening_id, position_name, status, num_positions, start_date, end_date FROM job_description
