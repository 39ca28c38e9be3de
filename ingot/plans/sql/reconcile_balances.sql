-- uses: warehouse
, daily AS (
    SELECT account_key, day,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS inbound,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS outbound
    FROM completed_rows GROUP BY account_key, day
), running AS (
    SELECT account_key, day,
           sum(inbound) OVER w - sum(outbound) OVER w AS balance,
           row_number() OVER (PARTITION BY account_key ORDER BY day DESC) AS rn
    FROM daily WINDOW w AS (PARTITION BY account_key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), report AS (SELECT account_key, balance AS report_balance FROM running WHERE rn = 1),
fact_side AS (
    SELECT account_key, sum(CASE WHEN direction_code = 'BUY' THEN base_amount
                                 WHEN direction_code = 'SELL' THEN -base_amount ELSE 0 END) AS fact_balance
    FROM completed_rows GROUP BY account_key
)
SELECT coalesce(r.account_key, f.account_key) AS account_key, r.report_balance, f.fact_balance
FROM report r FULL OUTER JOIN fact_side f ON r.account_key = f.account_key
WHERE r.report_balance IS DISTINCT FROM f.fact_balance
