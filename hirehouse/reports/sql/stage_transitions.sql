-- The moves between each pair of stages.
-- uses: moves
SELECT
    stage_in_name AS from_stage, next_name AS to_stage, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY stage_in_name) AS share,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM moves
GROUP BY stage_in_name, next_name
