-- For each opening, the five others with the most applicants in common.
WITH applied AS (
    SELECT *, count(*) OVER (PARTITION BY opening_id) AS applicants
    FROM (SELECT DISTINCT opening_id, candidate_id FROM applyfor)
    WHERE opening_id IS NOT NULL AND candidate_id IS NOT NULL
)
SELECT
    one.opening_id,
    row_number() OVER (PARTITION BY one.opening_id ORDER BY count(*) DESC, other.opening_id)::INTEGER AS place,
    other.opening_id AS other_opening_id,
    count(*) AS shared,
    shared / (one.applicants + other.applicants - shared) AS overlap
FROM applied AS one
JOIN applied AS other ON one.candidate_id = other.candidate_id AND one.opening_id <> other.opening_id
GROUP BY one.opening_id, other.opening_id, one.applicants, other.applicants
HAVING shared >= 2
QUALIFY place <= 5
