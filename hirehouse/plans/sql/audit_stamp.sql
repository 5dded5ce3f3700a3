-- The assignments with the date and time of the run.
SELECT *, DATE '2024-02-01' AS snapshot_date, TIMESTAMP '2024-02-01' AS created_dt, created_dt AS updated_dt
FROM person_in_charge
