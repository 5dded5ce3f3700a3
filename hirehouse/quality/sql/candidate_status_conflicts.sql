-- The candidates whose status contradicts their applications.
-- uses: outcomes
SELECT
    candidate_id, status,
    count(DISTINCT opening_id) AS applications,
    count(*) FILTER (stage_in_name NOT IN ('Hired', 'Rejected', 'Withdrawn')) AS undecided,
    count(DISTINCT opening_id) FILTER (was_hired) AS hires,
    CASE
        WHEN status = 'hired' THEN if(hires = 0, 'hire_not_in_history', NULL)
        WHEN hires > 0 THEN 'hire_not_in_status'
        WHEN status = 'new' AND applications > 0 THEN 'has_applied'
        WHEN status IN ('rejected', 'withdrawn') AND undecided > 0 THEN 'still_waiting'
        WHEN status IN ('active', 'on_hold') AND undecided = 0 THEN 'nothing_open'
    END AS problem
FROM (SELECT DISTINCT candidate_id, lower(trim(status, ' ')) AS status FROM candidates WHERE candidate_id IS NOT NULL)
LEFT JOIN outcomes USING (candidate_id)
WHERE status IN ('new', 'hired', 'active', 'on_hold', 'rejected', 'withdrawn')
GROUP BY candidate_id, status
HAVING problem IS NOT NULL
