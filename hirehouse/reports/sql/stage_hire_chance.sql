-- The chance of reaching a hire within twenty moves, by following the probability mass forward.
-- uses: moves
WITH RECURSIVE ways AS (
    SELECT
        department_id, stage_in_name AS stage, next_name,
        sum(count(*)) OVER (PARTITION BY department_id, stage_in_name)::BIGINT AS moves_out,
        count(*) / moves_out AS share
    FROM moves
    WHERE stage_in_name NOT IN ('Hired', 'Rejected', 'Withdrawn')
    GROUP BY department_id, stage_in_name, next_name
),
walks AS (
    SELECT department_id, stage, moves_out, next_name AS reached, share AS mass, 1 AS taken FROM ways
    UNION ALL
    SELECT walks.department_id, walks.stage, walks.moves_out, next_name, sum(mass * share), taken + 1
    FROM walks JOIN ways ON ways.department_id IS NOT DISTINCT FROM walks.department_id AND ways.stage = reached
    WHERE taken < 20
    GROUP BY ALL
)
SELECT department_id, stage, moves_out AS moves, coalesce(sum(mass) FILTER (reached = 'Hired'), 0) AS hire_chance
FROM walks
GROUP BY ALL
