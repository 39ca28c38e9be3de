-- uses: activity
SELECT from_profile, to_profile, count(*) AS transitions FROM (
    SELECT activity_profile AS from_profile,
           lead(activity_profile) OVER (PARTITION BY account_key ORDER BY activity_valid_from) AS to_profile,
           lead(activity_valid_from) OVER (PARTITION BY account_key ORDER BY activity_valid_from) AS nxt
    FROM product_activity_backfill)
WHERE nxt IS NOT NULL
GROUP BY from_profile, to_profile
