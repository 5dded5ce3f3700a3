-- The department that each opening counts towards.
SELECT opening_id, max(department_id) AS department_id FROM job_description GROUP BY opening_id
