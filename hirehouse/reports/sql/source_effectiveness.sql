-- The candidates of each channel who applied, got an offer and were hired.
SELECT
    CASE WHEN lower(trim(source, ' ')) NOT IN ('', 'nan', 'none') THEN lower(trim(source, ' ')) END AS channel,
    count(DISTINCT person.candidate_id) AS candidates,
    count(DISTINCT entry.candidate_id) AS applied,
    count(DISTINCT entry.candidate_id) FILTER (next_stage_name = 'Offered') AS offered,
    count(DISTINCT entry.candidate_id) FILTER (next_stage_name = 'Hired') AS hired,
    hired / nullif(applied, 0) AS hire_rate
FROM candidates AS person LEFT JOIN applyfor AS entry ON entry.candidate_id = person.candidate_id
WHERE person.candidate_id IS NOT NULL
GROUP BY channel
