-- Each stage row with the row that follows it.
-- uses: stage_log
SELECT candidate_id, opening_id, stage_in_name, stage_in_time, stage_out_name, stage_out_time, apply_id
FROM stage_log
