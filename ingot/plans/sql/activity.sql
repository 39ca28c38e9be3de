-- uses: warehouse
, activity_daily AS (
    SELECT account_key, day AS activity_date, min(create_date) AS first_activity_date,
           max(create_date) AS last_activity_date, count(DISTINCT natural_key) AS total_events,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS total_inbound,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS total_outbound,
           sum(fee_amount) AS total_fees
    FROM completed_rows GROUP BY account_key, day
),
daily_account_activity AS (
    SELECT *, total_inbound - total_outbound AS net_position,
           row_number() OVER (PARTITION BY account_key ORDER BY activity_date) AS activity_day_number
    FROM activity_daily
),
daily_account_activity_l AS (
    SELECT *, CASE WHEN activity_day_number = 1 THEN 'New Account'
                   WHEN activity_day_number <= 7 THEN 'First Week'
                   WHEN activity_day_number <= 30 THEN 'First Month'
                   ELSE 'Established' END AS account_stage
    FROM daily_account_activity
),
product_groups AS (
    SELECT account_key, day, product_type, direction_code, count(DISTINCT natural_key) AS n,
           sum(base_amount) AS volume, sum(fee_amount) AS fees, avg(CAST(base_amount AS DOUBLE)) AS mean_size
    FROM completed_rows GROUP BY account_key, day, product_type, direction_code
),
product_daily AS (
    SELECT account_key, day AS detail_date, count(DISTINCT product_type) AS unique_products,
           count(DISTINCT direction_code) AS unique_directions, CAST(sum(n) AS BIGINT) AS total_transactions,
           sum(volume) AS total_volume, sum(fees) AS total_fees, avg(mean_size) AS avg_transaction_size
    FROM product_groups GROUP BY account_key, day
),
daily_product_activity AS (
    SELECT *, CASE WHEN total_transactions >= 10 AND unique_products > 1 THEN 'Diversified Active'
                   WHEN total_transactions >= 10 AND unique_products = 1 THEN 'Single Product Active'
                   WHEN total_transactions >= 5 THEN 'Moderate Activity'
                   ELSE 'Low Activity' END AS activity_profile
    FROM product_daily
),
stage_versions AS (
    SELECT account_key, activity_date, first_activity_date, activity_day_number, account_stage,
           CAST(activity_date AS TIMESTAMP) AS stage_valid_from
    FROM (SELECT *, lag(account_stage) OVER (PARTITION BY account_key ORDER BY activity_date) AS prev,
                 row_number() OVER (PARTITION BY account_key ORDER BY activity_date) AS rn
          FROM daily_account_activity_l)
    WHERE rn = 1 OR prev IS DISTINCT FROM account_stage
),
account_stage_backfill AS (
    SELECT *, lead(stage_valid_from) OVER (PARTITION BY account_key ORDER BY stage_valid_from) AS stage_valid_to,
           sha256(concat_ws('|', CAST(account_key AS VARCHAR), strftime(stage_valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id
    FROM stage_versions
),
profile_versions AS (
    SELECT account_key, detail_date, unique_products, unique_directions, total_transactions,
           total_volume, total_fees, avg_transaction_size, activity_profile,
           CAST(detail_date AS TIMESTAMP) AS activity_valid_from
    FROM (SELECT *, lag(activity_profile) OVER (PARTITION BY account_key ORDER BY detail_date) AS prev,
                 row_number() OVER (PARTITION BY account_key ORDER BY detail_date) AS rn
          FROM daily_product_activity)
    WHERE rn = 1 OR prev IS DISTINCT FROM activity_profile
),
product_activity_backfill AS (
    SELECT *, lead(activity_valid_from) OVER (PARTITION BY account_key ORDER BY activity_valid_from) AS activity_valid_to,
           sha256(concat_ws('|', CAST(account_key AS VARCHAR), strftime(activity_valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id
    FROM profile_versions
)
