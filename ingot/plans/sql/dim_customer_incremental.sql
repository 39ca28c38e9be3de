-- uses: replay
SELECT * FROM dim_customer_incremental
