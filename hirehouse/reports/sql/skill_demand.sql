-- The openings, seats, applicants and hires of each skill.
-- uses: opening_counts
SELECT
    skill, count(*) AS openings,
    coalesce(sum(num_positions), 0)::BIGINT AS seats,
    coalesce(sum(total_uv), 0)::BIGINT AS applicants,
    coalesce(sum(total_hired), 0)::BIGINT AS hires,
    applicants / nullif(seats, 0) AS applicants_per_seat
FROM (
    SELECT opening_id, skill, max(num_positions) AS num_positions
    FROM (SELECT opening_id, num_positions, unnest(skills) AS skill FROM job_description)
    WHERE opening_id IS NOT NULL AND skill NOT IN ('', 'nan', 'None')
    GROUP BY ALL
)
LEFT JOIN opening_counts USING (opening_id)
GROUP BY skill
