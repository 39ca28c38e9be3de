-- uses: warehouse
SELECT * FROM dim_customer
