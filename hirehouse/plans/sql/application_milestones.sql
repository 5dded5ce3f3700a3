-- One row per application with its milestones.
-- uses: entries
SELECT
    candidate_id, opening_id,
    min(stage_in_time) AS started_at,
    min(stage_in_time) FILTER (stage_in_name = 'Interview') AS interviewed_at,
    min(stage_in_time) FILTER (stage_in_name = 'Offered') AS offered_at,
    min(stage_in_time) FILTER (stage_in_name = 'Hired') AS hired_at,
    min(stage_in_name) FILTER (next_time IS NULL) AS current_stage,
    max(stage_in_time) AS current_since,
    count(*) AS entries,
    count(*) FILTER (next_time > stage_in_time + INTERVAL 5 DAYS) AS late_moves
FROM entries
GROUP BY candidate_id, opening_id
