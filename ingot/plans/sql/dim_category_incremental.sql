-- uses: replay
SELECT * FROM dim_category_incremental
