-- Each application's last stage, where a closing entry beats others of the same time, and whether it had a hire.
-- uses: entries
SELECT candidate_id, opening_id, stage_in_name, bool_or(stage_in_name = 'Hired') OVER application AS was_hired
FROM entries
WINDOW application AS (PARTITION BY candidate_id, opening_id)
QUALIFY 1 = row_number() OVER (
    application ORDER BY stage_in_time DESC, stage_in_name IN ('Hired', 'Rejected', 'Withdrawn') DESC, stage_in_name DESC
)
