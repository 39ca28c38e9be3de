-- uses: activity
, stored_versions AS (
    SELECT account_key, activity_date, first_activity_date, activity_day_number, account_stage,
           CAST(activity_date AS TIMESTAMP) AS stage_valid_from
    FROM (SELECT *, lag(account_stage) OVER (PARTITION BY account_key ORDER BY activity_date) AS prev,
                 row_number() OVER (PARTITION BY account_key ORDER BY activity_date) AS rn
          FROM daily_account_activity_l WHERE activity_date < DATE '2024-03-15')
    WHERE rn = 1 OR prev IS DISTINCT FROM account_stage
), stored AS (
    SELECT *, lead(stage_valid_from) OVER (PARTITION BY account_key ORDER BY stage_valid_from) AS stage_valid_to
    FROM stored_versions
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT account_key, activity_date, first_activity_date, activity_day_number, account_stage,
               row_number() OVER (PARTITION BY account_key ORDER BY activity_date DESC) AS rn
        FROM daily_account_activity_l) WHERE rn = 1
), as_of(t) AS (VALUES (TIMESTAMP '2024-03-29 01:00:00')),
merged AS (
    SELECT s.account_key, s.activity_date, s.first_activity_date, s.activity_day_number, s.account_stage,
           s.stage_valid_from,
           CASE WHEN s.stage_valid_to IS NOT NULL THEN s.stage_valid_to
                WHEN l.account_key IS NULL OR l.account_stage IS DISTINCT FROM s.account_stage THEN (SELECT t FROM as_of)
           END AS stage_valid_to
    FROM stored s LEFT JOIN latest l ON s.account_key = l.account_key AND s.stage_valid_to IS NULL
    UNION ALL
    SELECT l.account_key, l.activity_date, l.first_activity_date, l.activity_day_number, l.account_stage,
           (SELECT t FROM as_of), NULL
    FROM latest l LEFT JOIN stored s ON s.account_key = l.account_key AND s.stage_valid_to IS NULL
    WHERE s.account_key IS NULL OR s.account_stage IS DISTINCT FROM l.account_stage
)
SELECT *, sha256(concat_ws('|', CAST(account_key AS VARCHAR), strftime(stage_valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id
FROM merged
