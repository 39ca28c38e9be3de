-- uses: warehouse
, daily AS (
    SELECT account_key, CAST(create_date AS DATE) AS status_date,
           count(DISTINCT natural_key) AS total_transactions,
           count(DISTINCT CASE WHEN status_code = 1 THEN natural_key END) AS completed_transactions,
           count(DISTINCT CASE WHEN status_code = 2 THEN natural_key END) AS pending_transactions,
           count(DISTINCT CASE WHEN status_code = 0 THEN natural_key END) AS rejected_transactions,
           sum(CASE WHEN status_code = 1 THEN base_amount ELSE 0 END) AS completed_volume,
           sum(CASE WHEN status_code = 2 THEN base_amount ELSE 0 END) AS pending_volume,
           sum(CASE WHEN status_code = 0 THEN base_amount ELSE 0 END) AS rejected_volume
    FROM fact_wide GROUP BY account_key, CAST(create_date AS DATE)
)
SELECT *,
       CAST(completed_transactions AS DOUBLE) / NULLIF(total_transactions, 0) AS completion_rate,
       CAST(rejected_transactions AS DOUBLE) / NULLIF(total_transactions, 0) AS rejection_rate,
       CASE WHEN total_transactions = 0 THEN 'Inactive'
            WHEN CAST(completed_transactions AS DOUBLE) / total_transactions >= 0.9 THEN 'High Success'
            WHEN CAST(completed_transactions AS DOUBLE) / total_transactions >= 0.7 THEN 'Moderate Success'
            ELSE 'Needs Review' END AS account_status
FROM daily
