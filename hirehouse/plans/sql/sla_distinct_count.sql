-- The distinct candidates of each opening who moved on in time.
-- uses: opening_counts
SELECT opening_id, total_sla_on_time FROM opening_counts
