-- uses: warehouse
SELECT * FROM dim_status
