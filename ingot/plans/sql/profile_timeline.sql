-- uses: activity
SELECT account_key, activity_profile, activity_valid_from, activity_valid_to FROM product_activity_backfill ORDER BY account_key, activity_valid_from
