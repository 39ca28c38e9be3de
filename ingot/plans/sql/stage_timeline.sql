-- uses: activity
SELECT account_key, account_stage, stage_valid_from, stage_valid_to FROM account_stage_backfill ORDER BY account_key, stage_valid_from
