-- uses: activity
SELECT account_stage, count(DISTINCT account_key) AS accounts,
       avg(epoch(coalesce(stage_valid_to, TIMESTAMP '2024-04-01 00:00:00') - stage_valid_from) / 86400.0) AS avg_days,
       CAST(floor(max(epoch(coalesce(stage_valid_to, TIMESTAMP '2024-04-01 00:00:00') - stage_valid_from) / 86400.0)) AS BIGINT) AS max_days
FROM account_stage_backfill GROUP BY account_stage
