-- uses: warehouse
SELECT * FROM dim_side
