-- Every readable time text in the tables, with the time that it names.
SELECT time_text, try_cast(time_text AS TIMESTAMP) AS parsed
FROM (
    SELECT apply_date AS time_text FROM candidates
    UNION SELECT query_time FROM query_log
    UNION SELECT unnest([last_time_stage, apply_date]) FROM ods_candidates
    UNION SELECT unnest([start_date, end_date]) FROM ods_job_description
)
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
    AND time_text NOT LIKE '0000%' AND parsed IS NOT NULL
