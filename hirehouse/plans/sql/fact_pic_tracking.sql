-- The recruiter scorecard.
-- uses: sorted_output
SELECT * REPLACE (CASE WHEN employee_code NOT IN ('', 'nan', 'None') THEN employee_code END AS employee_code)
FROM sorted_output
