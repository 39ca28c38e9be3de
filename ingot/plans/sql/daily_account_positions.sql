-- uses: warehouse
, daily AS (
    SELECT account_key, day AS balance_date,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS daily_inbound,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS daily_outbound,
           sum(fee_amount) AS daily_fees, count(DISTINCT natural_key) AS daily_transactions
    FROM completed_rows GROUP BY account_key, day
), running AS (
    SELECT *,
           sum(daily_inbound) OVER w AS total_inbound, sum(daily_outbound) OVER w AS total_outbound,
           sum(daily_fees) OVER w AS total_fees, sum(daily_transactions) OVER w AS total_transactions
    FROM daily
    WINDOW w AS (PARTITION BY account_key ORDER BY balance_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT account_key, balance_date, daily_inbound, daily_outbound, daily_fees, daily_transactions,
       total_inbound, total_outbound, total_fees, CAST(total_transactions AS BIGINT) AS total_transactions,
       total_inbound - total_outbound AS current_balance,
       CASE WHEN total_inbound - total_outbound > 0 THEN 'Positive'
            WHEN total_inbound - total_outbound < 0 THEN 'Negative' ELSE 'Zero' END AS balance_status
FROM running
