-- The stage log after one hourly batch.
-- uses: hourly_stage_log
SELECT * FROM hourly_stage_log
