-- uses: replay
, admitted AS (
    SELECT b.seq, b.account_key, b.record_id AS natural_key, b.creation_timestamp AS create_date,
           b.order_direction AS direction_code, b.base_amount, b.fee_amount,
           CAST(b.creation_timestamp AS DATE) AS day
    FROM fact_base b WHERE NOT b.is_late AND b.status_code = 1
), run_days AS (
    SELECT o.seq, (SELECT max(a.day) FROM admitted a WHERE a.seq < o.seq) AS reached FROM ordered_runs o
), written AS (
    SELECT a.* FROM admitted a JOIN run_days r ON a.seq = r.seq
    WHERE r.reached IS NULL OR a.day > r.reached
), day_numbers AS (
    SELECT account_key, day, row_number() OVER (PARTITION BY account_key ORDER BY day) AS activity_day_number
    FROM (SELECT DISTINCT account_key, day FROM admitted)
), daily AS (
    SELECT account_key, day AS activity_date, min(create_date) AS first_activity_date,
           max(create_date) AS last_activity_date, count(DISTINCT natural_key) AS total_events,
           sum(CASE WHEN direction_code = 'BUY' THEN base_amount ELSE 0 END) AS total_inbound,
           sum(CASE WHEN direction_code = 'SELL' THEN base_amount ELSE 0 END) AS total_outbound,
           sum(fee_amount) AS total_fees
    FROM written GROUP BY account_key, day
)
SELECT d.account_key, d.activity_date, d.first_activity_date, d.last_activity_date, d.total_events,
       d.total_inbound, d.total_outbound, d.total_fees, d.total_inbound - d.total_outbound AS net_position,
       n.activity_day_number,
       CASE WHEN n.activity_day_number = 1 THEN 'New Account'
            WHEN n.activity_day_number <= 7 THEN 'First Week'
            WHEN n.activity_day_number <= 30 THEN 'First Month'
            ELSE 'Established' END AS account_stage
FROM daily d JOIN day_numbers n ON d.account_key = n.account_key AND d.activity_date = n.day
