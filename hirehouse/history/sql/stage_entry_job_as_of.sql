-- Each stage row with the last known state of its opening.
SELECT
    apply_id, candidate_id, entry.opening_id, stage_in_time, load_date,
    CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status, num_positions
FROM (SELECT *, row_number() OVER () AS row_id FROM applyfor) AS entry
LEFT JOIN ods_job_description AS job ON job.opening_id = entry.opening_id AND load_date <= stage_in_time::DATE
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_date DESC, job.status DESC, num_positions DESC) = 1
