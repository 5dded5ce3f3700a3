-- Where the applications with an offer stand, by department and month of the first offer.
-- uses: entries, outcomes, opening_departments
SELECT
    department_id, date_trunc('month', offered_at)::DATE AS month, count(*) AS offers,
    count(*) FILTER (stage_in_name = 'Hired') AS hired,
    count(*) FILTER (stage_in_name = 'Rejected') AS rejected,
    count(*) FILTER (stage_in_name = 'Withdrawn') AS withdrawn,
    offers - hired - rejected - withdrawn AS pending,
    hired / nullif(hired + rejected + withdrawn, 0) AS acceptance_rate
FROM (
    SELECT candidate_id, opening_id, min(stage_in_time) AS offered_at
    FROM entries WHERE stage_in_name = 'Offered' GROUP BY ALL
)
JOIN outcomes USING (candidate_id, opening_id)
LEFT JOIN opening_departments USING (opening_id)
GROUP BY department_id, month
