-- Each status code with its label.
SELECT opening_id, status, CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS label
FROM job_description
