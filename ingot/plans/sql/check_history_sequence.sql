-- uses: activity
, s AS (
    SELECT account_key, stage_valid_from AS f, stage_valid_to AS t,
           lead(stage_valid_from) OVER (PARTITION BY account_key ORDER BY stage_valid_from) AS nxt,
           lead(1) OVER (PARTITION BY account_key ORDER BY stage_valid_from) IS NULL AS last
    FROM account_stage_backfill
), p AS (
    SELECT account_key, activity_valid_from AS f, activity_valid_to AS t,
           lead(activity_valid_from) OVER (PARTITION BY account_key ORDER BY activity_valid_from) AS nxt,
           lead(1) OVER (PARTITION BY account_key ORDER BY activity_valid_from) IS NULL AS last
    FROM product_activity_backfill
)
SELECT 'account_stage_history' AS table_name, account_key, f AS valid_from FROM s
WHERE (t IS NOT NULL AND t <= f) OR (NOT last AND (t IS NULL OR t > nxt)) OR (last AND t IS NOT NULL)
UNION ALL
SELECT 'product_activity_history', account_key, f FROM p
WHERE (t IS NOT NULL AND t <= f) OR (NOT last AND (t IS NULL OR t > nxt)) OR (last AND t IS NOT NULL)
