-- uses: replay
SELECT category_key, product_type, category_level_3, category_level_4
FROM dim_category_incremental
WHERE category_level_3 IS NOT NULL
  AND category_key NOT IN (SELECT category_key FROM fact_orders_incremental)
