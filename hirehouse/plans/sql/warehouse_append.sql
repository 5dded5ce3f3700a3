-- The rows of every batch after a refresh and two hourly runs.
-- uses: model_sizes
SELECT table_name, unnest(if(table_name = 'query_log', ['refresh'], ['refresh', 'h01', 'h02'])) AS batch_id, row_count
FROM model_sizes
WHERE row_count > 0
