-- uses: warehouse
SELECT DISTINCT 'dim_status' AS table_name, 'status_code' AS column_name, CAST(status_code AS VARCHAR) AS bad_value
FROM dim_status WHERE status_code IS NOT NULL AND status_code NOT IN (0, 1, 2)
UNION ALL SELECT DISTINCT 'dim_side', 'direction_code', direction_code FROM dim_side
WHERE direction_code IS NOT NULL AND direction_code NOT IN ('BUY', 'SELL')
UNION ALL SELECT DISTINCT 'dim_order_type', 'operation_code', operation_code FROM dim_order_type
WHERE operation_code IS NOT NULL AND operation_code NOT IN ('MARKET', 'LIMIT')
UNION ALL SELECT DISTINCT 'dim_category', 'product_type', product_type FROM dim_category
WHERE product_type IS NOT NULL AND product_type NOT IN ('GOLD', 'SILVER')
UNION ALL SELECT DISTINCT 'dim_category', 'category_level_2', category_level_2 FROM dim_category
WHERE category_level_2 IS NOT NULL AND category_level_2 NOT IN ('USD', 'EUR', 'GBP')
UNION ALL SELECT DISTINCT 'dim_category', 'category_level_4', category_level_4 FROM dim_category
WHERE category_level_4 IS NOT NULL AND category_level_4 NOT IN ('GTC', 'IOC', 'FOK')
