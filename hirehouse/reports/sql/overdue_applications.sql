-- The undecided applications to open positions that have waited for more than five days.
-- uses: entries
WITH past AS (FROM entries WHERE stage_in_time < TIMESTAMP '2024-02-01')
SELECT
    candidate_id, opening_id, stage_in_name, stage_in_time,
    (epoch_us(TIMESTAMP '2024-02-01') - epoch_us(stage_in_time)) / 86400e6 AS days_waiting,
    row_number() OVER (PARTITION BY opening_id ORDER BY stage_in_time, candidate_id) AS queue_place
FROM past
ANTI JOIN (FROM past WHERE stage_in_name IN ('Hired', 'Rejected', 'Withdrawn')) USING (candidate_id, opening_id)
SEMI JOIN (FROM job_description WHERE status IN (10, 7)) USING (opening_id)
WHERE (next_time IS NULL OR next_time >= TIMESTAMP '2024-02-01')
    AND stage_in_time + INTERVAL 5 DAYS < TIMESTAMP '2024-02-01'
