-- uses: warehouse
SELECT 'account_key' AS column_name, natural_key, account_key AS key_value FROM fact_orders
WHERE account_key IS NOT NULL AND account_key NOT IN (SELECT account_key FROM dim_customer)
UNION ALL SELECT 'approval_key', natural_key, approval_key FROM fact_orders
WHERE approval_key IS NOT NULL AND approval_key NOT IN (SELECT approval_key FROM dim_status)
UNION ALL SELECT 'category_key', natural_key, category_key FROM fact_orders
WHERE category_key IS NOT NULL AND category_key NOT IN (SELECT category_key FROM dim_category)
UNION ALL SELECT 'direction_key', natural_key, direction_key FROM fact_orders
WHERE direction_key IS NOT NULL AND direction_key NOT IN (SELECT direction_key FROM dim_side)
UNION ALL SELECT 'operation_key', natural_key, operation_key FROM fact_orders
WHERE operation_key IS NOT NULL AND operation_key NOT IN (SELECT operation_key FROM dim_order_type)
UNION ALL SELECT 'provider_key', natural_key, provider_key FROM fact_orders
WHERE provider_key IS NOT NULL AND provider_key NOT IN (SELECT provider_key FROM dim_provider)
