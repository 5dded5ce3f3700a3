-- The applications of each opening that passed the main stages in order.
-- uses: entries
WITH RECURSIVE reached AS (
    SELECT candidate_id, opening_id, 0 AS step, min(stage_in_time) AS reached_at
    FROM entries
    GROUP BY candidate_id, opening_id
    UNION ALL
    SELECT candidate_id, opening_id, step + 1, min(stage_in_time)
    FROM reached JOIN entries USING (candidate_id, opening_id)
    WHERE stage_in_name = ['Applied', 'Screen', 'Interview', 'Offered', 'Hired'][step + 1]
        AND stage_in_time >= reached_at
    GROUP BY candidate_id, opening_id, step
)
SELECT
    opening_id,
    count(*) FILTER (step = 0) AS applications,
    count(*) FILTER (step = 1) AS applied,
    count(*) FILTER (step = 2) AS screened,
    count(*) FILTER (step = 3) AS interviewed,
    count(*) FILTER (step = 4) AS offered,
    count(*) FILTER (step = 5) AS hired
FROM reached
GROUP BY opening_id
