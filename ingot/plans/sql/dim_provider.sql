-- uses: warehouse
SELECT * FROM dim_provider
