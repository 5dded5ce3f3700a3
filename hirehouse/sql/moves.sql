-- Each pair of consecutive entries with its length and the department of its opening.
-- uses: entries, opening_departments
SELECT *, epoch_us(next_time) - epoch_us(stage_in_time) AS micros, micros / 86400e6 AS days
FROM entries LEFT JOIN opening_departments USING (opening_id)
WHERE next_time IS NOT NULL
