-- uses: warehouse
, daily AS (
    SELECT account_key, day AS activity_date, min(create_date) AS first_activity_date,
           max(create_date) AS last_activity_date, count(DISTINCT natural_key) AS total_events,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS total_inbound,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS total_outbound,
           sum(fee_amount) AS total_fees
    FROM completed_rows GROUP BY account_key, day
)
SELECT account_key, activity_date, first_activity_date, last_activity_date, total_events,
       total_inbound, total_outbound, total_fees, total_inbound - total_outbound AS net_position,
       row_number() OVER (PARTITION BY account_key ORDER BY activity_date) AS activity_day_number,
       CASE WHEN row_number() OVER (PARTITION BY account_key ORDER BY activity_date) = 1 THEN 'New Account'
            WHEN row_number() OVER (PARTITION BY account_key ORDER BY activity_date) <= 7 THEN 'First Week'
            WHEN row_number() OVER (PARTITION BY account_key ORDER BY activity_date) <= 30 THEN 'First Month'
            ELSE 'Established' END AS account_stage
FROM daily
