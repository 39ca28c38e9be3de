-- uses: activity
, calendar AS (
    SELECT CAST(unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily_account_activity
)
SELECT day AS activity_date,
       count(DISTINCT account_key) FILTER (a.activity_date = day) AS daily_accounts,
       count(DISTINCT account_key) FILTER (a.activity_date > day - 7) AS weekly_accounts,
       count(DISTINCT account_key) AS monthly_accounts
FROM calendar LEFT JOIN daily_account_activity a ON a.activity_date BETWEEN day - 29 AND day
GROUP BY day
