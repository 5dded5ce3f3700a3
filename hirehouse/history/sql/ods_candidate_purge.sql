-- The rows of each stored copy before and after erased candidates are deleted.
SELECT
    load_date, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT candidate_id) FILTER (erased) AS candidates_removed
FROM (
    SELECT *, candidate_id IS NOT NULL AND NOT EXISTS (FROM candidates WHERE candidate_id = kept.candidate_id) AS erased
    FROM ods_candidates AS kept
)
GROUP BY load_date
