-- Recruiters ranked by the hires of their openings.
-- uses: assignments, opening_counts
SELECT *, rank() OVER (ORDER BY hires DESC) AS place
FROM (
    SELECT
        employee_code, count(*) AS openings,
        coalesce(sum(total_uv), 0)::BIGINT AS applicants,
        coalesce(sum(total_hired), 0)::BIGINT AS hires,
        coalesce(sum(total_hired / team), 0) AS hire_credit
    FROM (SELECT *, count(*) OVER (PARTITION BY opening_id) AS team FROM assignments)
    LEFT JOIN opening_counts USING (opening_id)
    GROUP BY employee_code
)
