-- The columns of the source tables, with their positions and types.
SELECT table_name, column_name, ordinal_position::INTEGER AS position, data_type
FROM information_schema.columns
WHERE table_name IN (
    'applyfor', 'candidates', 'job_description', 'person_in_charge', 'employee', 'department', 'query_log'
)
