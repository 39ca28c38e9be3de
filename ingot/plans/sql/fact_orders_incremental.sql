-- uses: replay
SELECT * FROM fact_orders_incremental
