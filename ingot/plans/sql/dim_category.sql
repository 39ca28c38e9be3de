-- uses: warehouse
SELECT * FROM dim_category
