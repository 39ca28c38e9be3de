-- uses: warehouse
, groups AS (
    SELECT account_key, day, product_type, direction_code, count(DISTINCT natural_key) AS n,
           sum(base_amount) AS volume, sum(fee_amount) AS fees, avg(CAST(base_amount AS DOUBLE)) AS mean_size
    FROM completed_rows GROUP BY account_key, day, product_type, direction_code
), daily AS (
    SELECT account_key, day AS detail_date, count(DISTINCT product_type) AS unique_products,
           count(DISTINCT direction_code) AS unique_directions, sum(n) AS total_transactions,
           sum(volume) AS total_volume, sum(fees) AS total_fees, avg(mean_size) AS avg_transaction_size
    FROM groups GROUP BY account_key, day
)
SELECT account_key, detail_date, unique_products, unique_directions,
       CAST(total_transactions AS BIGINT) AS total_transactions, total_volume, total_fees,
       avg_transaction_size,
       CASE WHEN total_transactions >= 10 AND unique_products > 1 THEN 'Diversified Active'
            WHEN total_transactions >= 10 AND unique_products = 1 THEN 'Single Product Active'
            WHEN total_transactions >= 5 THEN 'Moderate Activity'
            ELSE 'Low Activity' END AS activity_profile
FROM daily
