-- The groups of candidate ids that shared contacts chain together.
WITH RECURSIVE known AS (FROM candidates WHERE candidate_id IS NOT NULL),
contacts AS (
    FROM (
        SELECT candidate_id, lower(trim(email, ' ')) AS contact FROM known WHERE contains(email, '@')
        UNION
        SELECT candidate_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM known WHERE len(digits) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
linked(candidate_id, other) AS (
    SELECT candidate_id, candidate_id FROM known
    UNION
    SELECT linked.candidate_id, theirs.candidate_id
    FROM linked JOIN contacts AS ours ON ours.candidate_id = other JOIN contacts AS theirs USING (contact)
)
SELECT candidate_id, min(other) AS person_id, count(*) AS group_size FROM linked GROUP BY candidate_id
