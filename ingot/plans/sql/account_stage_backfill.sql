-- uses: activity
SELECT * FROM account_stage_backfill
