-- uses: activity
SELECT * FROM product_activity_backfill
