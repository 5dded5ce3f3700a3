-- The scorecard counts of each opening at the start of each month.
WITH visible AS (
    SELECT
        month_start::DATE AS snapshot_date, opening_id, candidate_id, stage_in_time, next_stage_time,
        CASE WHEN next_stage_time < month_start THEN next_stage_name END AS next_stage_name
    FROM applyfor
    JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) AS months(month_start)
        ON stage_in_time < month_start
    WHERE opening_id IS NOT NULL
)
SELECT
    snapshot_date,
    opening_id,
    count(DISTINCT candidate_id) AS total_uv,
    count(DISTINCT candidate_id) FILTER (next_stage_name = 'Hired') AS total_hired,
    count(DISTINCT candidate_id) FILTER (next_stage_name = 'Offered') AS total_offered,
    count(DISTINCT candidate_id) FILTER (
        next_stage_name IS NOT NULL AND next_stage_time <= stage_in_time + INTERVAL 5 DAYS
    ) AS total_sla_on_time
FROM visible
GROUP BY snapshot_date, opening_id
