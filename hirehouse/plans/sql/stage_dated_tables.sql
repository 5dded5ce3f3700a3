-- The stored candidates of the second run date.
SELECT * EXCLUDE (load_date) FROM ods_candidates WHERE load_date = DATE '2024-01-31'
