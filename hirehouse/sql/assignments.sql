-- Each complete pair of a recruiter and an opening once.
SELECT DISTINCT employee_code, opening_id
FROM person_in_charge
WHERE opening_id IS NOT NULL AND employee_code NOT IN ('', 'nan', 'None')
