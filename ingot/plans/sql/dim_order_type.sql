-- uses: warehouse
SELECT * FROM dim_order_type
