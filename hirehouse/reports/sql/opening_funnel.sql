-- The scorecard counts of each opening.
-- uses: opening_counts
SELECT * FROM opening_counts
