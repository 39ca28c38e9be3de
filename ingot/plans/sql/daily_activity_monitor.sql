-- uses: activity
SELECT a.activity_date, count(*) AS total_accounts,
       count(*) FILTER (WHERE a.account_stage = 'New Account') AS new_accounts,
       count(*) FILTER (WHERE p.activity_profile = 'Diversified Active') AS active_traders
FROM daily_account_activity_l a
LEFT JOIN daily_product_activity p ON a.account_key = p.account_key AND a.activity_date = p.detail_date
GROUP BY a.activity_date ORDER BY a.activity_date
