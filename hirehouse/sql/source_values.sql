-- Every value of the source tables as text, with its table and column.
SELECT 'applyfor' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM applyfor)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'candidates' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM candidates)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'job_description' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM job_description)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'person_in_charge' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM person_in_charge)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'employee' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employee)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'department' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM department)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'query_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM query_log)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
