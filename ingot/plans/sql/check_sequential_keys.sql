-- uses: replay
, key_values AS (
    SELECT 'fact_orders' AS table_name, 'id' AS column_name, id AS value FROM fact_orders_incremental
    UNION ALL SELECT 'dim_customer', 'account_key', account_key FROM dim_customer_incremental
    UNION ALL SELECT 'dim_category', 'category_key', category_key FROM dim_category_incremental
    UNION ALL SELECT 'dim_status', 'approval_key', k FROM status_keys
    UNION ALL SELECT 'dim_side', 'direction_key', k FROM code_keys WHERE dim = 'side'
    UNION ALL SELECT 'dim_order_type', 'operation_key', k FROM code_keys WHERE dim = 'type'
    UNION ALL SELECT 'dim_provider', 'provider_key', k FROM code_keys WHERE dim = 'provider'
), ordered AS (
    SELECT table_name, column_name, value,
           lag(value) OVER (PARTITION BY table_name, column_name ORDER BY value) AS previous_value
    FROM (SELECT * FROM key_values WHERE value IS NOT NULL)
)
SELECT table_name, column_name, value, previous_value FROM ordered
WHERE previous_value IS NOT NULL AND value <> previous_value + 1
