-- The winning row of each candidate in each stored copy.
SELECT DISTINCT ON (candidate_id, load_date) *
FROM ods_candidates
WHERE candidate_id IS NOT NULL
ORDER BY
    last_time_stage DESC, candidate_name DESC, status DESC, source DESC, assign_username DESC, reason DESC,
    apply_date DESC
