-- The stored copy of the openings from the last full day.
SELECT * EXCLUDE (load_date) FROM ods_job_description WHERE load_date = DATE '2024-01-31'
