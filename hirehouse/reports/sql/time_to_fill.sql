-- When each opening filled its last seat.
-- uses: entries
WITH hire_times AS (
    SELECT opening_id, list(hired_at ORDER BY hired_at) AS times
    FROM (
        SELECT opening_id, min(stage_in_time) AS hired_at
        FROM entries WHERE stage_in_name = 'Hired' GROUP BY candidate_id, opening_id
    )
    GROUP BY opening_id
)
SELECT
    opening_id, num_positions, coalesce(len(times), 0) AS hires,
    CASE WHEN num_positions >= 1 THEN times[num_positions] END AS filled_at,
    (filled_at::DATE - start_date)::INTEGER AS days_to_fill,
    CASE WHEN num_positions IS NOT NULL THEN greatest(num_positions - hires, 0) END AS seats_left
FROM (
    SELECT opening_id, max(num_positions) AS num_positions, min(start_date) AS start_date
    FROM job_description WHERE opening_id IS NOT NULL GROUP BY opening_id
)
LEFT JOIN hire_times USING (opening_id)
