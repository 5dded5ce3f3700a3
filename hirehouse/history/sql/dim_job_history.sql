-- The versions of each opening.
WITH runs AS (
    SELECT
        load_date,
        row_number() OVER (ORDER BY load_date) AS run,
        lead(load_date) OVER (ORDER BY load_date) AS next_date
    FROM (SELECT DISTINCT load_date FROM ods_job_description)
),
winners AS (
    SELECT DISTINCT ON (opening_id, load_date) *
    FROM ods_job_description
    WHERE opening_id IS NOT NULL
    ORDER BY position_name DESC, status DESC, num_positions DESC, start_date DESC, end_date DESC
),
decoded AS (
    SELECT * REPLACE (CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status)
    FROM winners JOIN runs USING (load_date)
),
stretches AS (
    SELECT *, run - row_number() OVER (
        PARTITION BY opening_id, position_name, status, num_positions, start_date, end_date ORDER BY run
    ) AS stretch
    FROM decoded
)
SELECT
    opening_id,
    row_number() OVER (PARTITION BY opening_id ORDER BY min(load_date))::INTEGER AS version,
    position_name, status, num_positions, start_date, end_date,
    min(load_date) AS valid_from, last(next_date ORDER BY run) AS valid_to, valid_to IS NULL AS is_current
FROM stretches
GROUP BY opening_id, position_name, status, num_positions, start_date, end_date, stretch
