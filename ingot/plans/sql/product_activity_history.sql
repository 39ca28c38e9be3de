-- uses: activity
, stored_versions AS (
    SELECT account_key, detail_date, unique_products, unique_directions, total_transactions,
           total_volume, total_fees, avg_transaction_size, activity_profile,
           CAST(detail_date AS TIMESTAMP) AS activity_valid_from
    FROM (SELECT *, lag(activity_profile) OVER (PARTITION BY account_key ORDER BY detail_date) AS prev,
                 row_number() OVER (PARTITION BY account_key ORDER BY detail_date) AS rn
          FROM daily_product_activity WHERE detail_date < DATE '2024-03-15')
    WHERE rn = 1 OR prev IS DISTINCT FROM activity_profile
), stored AS (
    SELECT *, lead(activity_valid_from) OVER (PARTITION BY account_key ORDER BY activity_valid_from) AS activity_valid_to
    FROM stored_versions
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT account_key, detail_date, unique_products, unique_directions, total_transactions,
               total_volume, total_fees, avg_transaction_size, activity_profile,
               row_number() OVER (PARTITION BY account_key ORDER BY detail_date DESC) AS rn
        FROM daily_product_activity) WHERE rn = 1
), as_of(t) AS (VALUES (TIMESTAMP '2024-03-29 01:00:00')),
merged AS (
    SELECT s.account_key, s.detail_date, s.unique_products, s.unique_directions, s.total_transactions,
           s.total_volume, s.total_fees, s.avg_transaction_size, s.activity_profile, s.activity_valid_from,
           CASE WHEN s.activity_valid_to IS NOT NULL THEN s.activity_valid_to
                WHEN l.account_key IS NULL OR l.activity_profile IS DISTINCT FROM s.activity_profile THEN (SELECT t FROM as_of)
           END AS activity_valid_to
    FROM stored s LEFT JOIN latest l ON s.account_key = l.account_key AND s.activity_valid_to IS NULL
    UNION ALL
    SELECT l.account_key, l.detail_date, l.unique_products, l.unique_directions, l.total_transactions,
           l.total_volume, l.total_fees, l.avg_transaction_size, l.activity_profile,
           (SELECT t FROM as_of), NULL
    FROM latest l LEFT JOIN stored s ON s.account_key = l.account_key AND s.activity_valid_to IS NULL
    WHERE s.account_key IS NULL OR s.activity_profile IS DISTINCT FROM l.activity_profile
)
SELECT *, sha256(concat_ws('|', CAST(account_key AS VARCHAR), strftime(activity_valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id
FROM merged
