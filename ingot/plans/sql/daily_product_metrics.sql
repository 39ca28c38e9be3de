-- uses: warehouse
, daily AS (
    SELECT day AS order_date, product_type, count(DISTINCT account_key) AS active_accounts,
           count(DISTINCT natural_key) AS total_transactions, sum(base_amount) AS total_volume,
           sum(fee_amount) AS total_fees, avg(CAST(base_amount AS DOUBLE)) AS avg_transaction_size,
           count(DISTINCT CASE WHEN direction_code = 'BUY' THEN natural_key END) AS buy_transactions,
           count(DISTINCT CASE WHEN direction_code = 'SELL' THEN natural_key END) AS sell_transactions,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS buy_volume,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS sell_volume
    FROM completed_rows GROUP BY day, product_type
)
SELECT order_date, product_type, active_accounts, total_transactions, total_volume, total_fees,
       avg_transaction_size, buy_transactions, sell_transactions, buy_volume, sell_volume,
       buy_volume - sell_volume AS net_flow,
       CASE WHEN buy_volume > sell_volume THEN 'Net Inflow'
            WHEN sell_volume > buy_volume THEN 'Net Outflow' ELSE 'Balanced' END AS flow_status,
       CAST(buy_transactions AS DOUBLE) / NULLIF(total_transactions, 0) AS buy_ratio,
       CAST(sell_transactions AS DOUBLE) / NULLIF(total_transactions, 0) AS sell_ratio
FROM daily
