-- The staged candidates with the date of their snapshot.
-- uses: null_sentinels
SELECT
    * REPLACE (strftime(last_time_stage, '%Y-%m-%dT%H:%M:%S') AS last_time_stage),
    DATE '2024-02-01' AS load_date
FROM null_sentinels
