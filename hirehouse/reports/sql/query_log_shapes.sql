-- The logged statements grouped regardless of their literals.
SELECT shape, count(*) AS runs, count(DISTINCT user_id) AS users
FROM (
    SELECT
        user_id,
        translate(query_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(lowered, '''[^'']*''', '?', 'g') AS without_texts,
        regexp_replace(without_texts, '[0-9]+', '?', 'g') AS without_numbers,
        trim(regexp_replace(without_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS spaced,
        regexp_replace(spaced, '\?(, ?\?)+', '?', 'g') AS shape
    FROM (SELECT DISTINCT * FROM query_log WHERE query_text NOT IN ('', 'nan', 'None'))
)
GROUP BY shape
