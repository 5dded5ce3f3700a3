-- The distinct hired and offered candidates of each opening.
-- uses: opening_counts
SELECT opening_id, total_hired, total_offered FROM opening_counts
