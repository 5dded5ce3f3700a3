-- The fifty most common routes through the stages.
-- uses: entries
SELECT
    row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS place,
    path, count(*) AS applications, count(*) / sum(count(*)) OVER () AS share, avg(days) AS avg_days
FROM (
    SELECT
        string_agg(stage_in_name, ' > ' ORDER BY stage_in_time, stage_in_name)
            FILTER (next_name IS DISTINCT FROM stage_in_name) AS path,
        (epoch_us(max(stage_in_time)) - epoch_us(min(stage_in_time))) / 86400e6 AS days
    FROM entries
    GROUP BY candidate_id, opening_id
)
GROUP BY path
QUALIFY place <= 50
