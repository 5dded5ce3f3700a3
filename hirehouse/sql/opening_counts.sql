-- The distinct candidates of each opening who applied, were hired, got an offer and moved on in time.
SELECT
    opening_id,
    count(DISTINCT candidate_id) AS total_uv,
    count(DISTINCT candidate_id) FILTER (next_stage_name = 'Hired') AS total_hired,
    count(DISTINCT candidate_id) FILTER (next_stage_name = 'Offered') AS total_offered,
    count(DISTINCT candidate_id) FILTER (
        next_stage_name IS NOT NULL AND next_stage_time <= stage_in_time + INTERVAL 5 DAYS
    ) AS total_sla_on_time
FROM applyfor
GROUP BY opening_id
