-- The distinct candidates of each opening.
-- uses: opening_counts
SELECT opening_id, total_uv FROM opening_counts
