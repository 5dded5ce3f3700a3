-- The rows and nulls of every warehouse column.
-- uses: dim_job, dim_employee, dim_department, dim_candidate, fact_candidate_log, fact_pic_tracking, query_log_load
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    FROM (SELECT 'dim_job' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_job)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'dim_employee' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_employee)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'dim_department' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_department)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'dim_candidate' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_candidate)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'fact_candidate_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_candidate_log)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'fact_pic_tracking' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_pic_tracking)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'query_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM query_log_load)
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
