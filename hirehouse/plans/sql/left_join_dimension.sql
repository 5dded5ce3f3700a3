-- Each assignment with the status and seats of its opening.
SELECT employee_code, opening_id, status, num_positions
FROM person_in_charge LEFT JOIN job_description USING (opening_id)
