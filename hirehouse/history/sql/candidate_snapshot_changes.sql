-- The inserts, updates and deletes between consecutive copies of the candidates.
-- uses: daily_candidates
WITH runs AS (
    SELECT load_date AS day, lag(load_date) OVER (ORDER BY load_date) AS previous_day
    FROM (SELECT DISTINCT load_date FROM ods_candidates)
    QUALIFY previous_day IS NOT NULL
),
earlier AS (SELECT * FROM daily_candidates JOIN runs ON load_date = previous_day),
later AS (SELECT * FROM daily_candidates JOIN runs ON load_date = day)
SELECT
    day AS load_date,
    candidate_id,
    CASE WHEN earlier.day IS NULL THEN 'insert' WHEN later.day IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN change = 'update' THEN concat_ws(
        ',',
        CASE WHEN earlier.candidate_name IS DISTINCT FROM later.candidate_name THEN 'candidate_name' END,
        CASE WHEN earlier.status IS DISTINCT FROM later.status THEN 'status' END,
        CASE WHEN earlier.last_time_stage IS DISTINCT FROM later.last_time_stage THEN 'last_time_stage' END,
        CASE WHEN earlier.source IS DISTINCT FROM later.source THEN 'source' END,
        CASE WHEN earlier.assign_username IS DISTINCT FROM later.assign_username THEN 'assign_username' END,
        CASE WHEN earlier.reason IS DISTINCT FROM later.reason THEN 'reason' END,
        CASE WHEN earlier.apply_date IS DISTINCT FROM later.apply_date THEN 'apply_date' END
    ) END AS changed_columns
FROM earlier FULL JOIN later USING (day, candidate_id)
WHERE changed_columns IS DISTINCT FROM ''
