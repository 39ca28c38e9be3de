-- uses: warehouse
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month, product_type,
       sum(base_amount) AS total_volume, sum(fee_amount) AS total_fees,
       count(DISTINCT natural_key) AS total_orders, count(DISTINCT account_key) AS active_accounts
FROM completed_rows GROUP BY 1, 2
