-- Each application date with the time that it names.
-- uses: readable_times
SELECT candidate_id, apply_date, parsed AS applied_at
FROM candidates LEFT JOIN readable_times ON time_text = apply_date
