-- First-load warehouse in DuckDB: every landing row is one load.
WITH feed_first AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, run_key_ref) AS copy_rank
        FROM order_feed)
    WHERE copy_rank = 1
),
customer_email AS (
    SELECT user_identifier, user_email FROM (
        SELECT user_identifier, user_email,
               row_number() OVER (PARTITION BY user_identifier
                                  ORDER BY creation_timestamp, record_id, loaded_at, run_key_ref) AS rn
        FROM order_feed WHERE user_email IS NOT NULL)
    WHERE rn = 1
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY m.user_identifier NULLS FIRST) AS BIGINT) AS account_key,
           m.user_identifier, e.user_email
    FROM (SELECT DISTINCT user_identifier FROM order_feed) m
    LEFT JOIN customer_email e ON m.user_identifier IS NOT DISTINCT FROM e.user_identifier
),
dim_status AS (
    SELECT CAST(row_number() OVER (ORDER BY status_code NULLS FIRST) AS BIGINT) AS approval_key,
           status_code,
           CASE status_code WHEN 0 THEN 'Cancelled' WHEN 1 THEN 'Completed' WHEN 2 THEN 'Pending'
                ELSE 'Unknown' END AS status_detail
    FROM (SELECT DISTINCT status_code FROM order_feed)
),
dim_side AS (
    SELECT CAST(row_number() OVER (ORDER BY order_direction NULLS FIRST) AS BIGINT) AS direction_key,
           order_direction AS direction_code,
           CASE order_direction WHEN 'BUY' THEN 'Buy Order' WHEN 'SELL' THEN 'Sell Order'
                ELSE 'Unknown' END AS direction_description
    FROM (SELECT DISTINCT order_direction FROM order_feed)
),
dim_order_type AS (
    SELECT CAST(row_number() OVER (ORDER BY order_type NULLS FIRST) AS BIGINT) AS operation_key,
           order_type AS operation_code,
           CASE order_type WHEN 'MARKET' THEN 'Market Order' WHEN 'LIMIT' THEN 'Limit Order'
                ELSE 'Unknown' END AS operation_description
    FROM (SELECT DISTINCT order_type FROM order_feed)
),
category_rows AS (
    SELECT trim(base_currency) AS p, trim(market_symbol) AS s, trim(time_validity) AS v,
           trim(quote_currency) AS q
    FROM order_feed
),
dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY p NULLS FIRST, s NULLS FIRST, v NULLS FIRST) AS BIGINT) AS category_key,
           p AS product_type, p AS category_level_1, min(q) AS category_level_2,
           s AS category_level_3, v AS category_level_4
    FROM category_rows GROUP BY p, s, v
),
dim_provider AS (
    SELECT CAST(row_number() OVER (ORDER BY liquidity_provider NULLS FIRST) AS BIGINT) AS provider_key,
           liquidity_provider AS provider_code, liquidity_provider AS provider_name,
           TRUE AS is_active, min(creation_timestamp) AS insert_timestamp, 'Active' AS provider_status
    FROM order_feed GROUP BY liquidity_provider
),
fact_wide AS (
    SELECT CAST(row_number() OVER (ORDER BY f.creation_timestamp, f.record_id) AS BIGINT) AS id,
           f.record_id AS natural_key, f.creation_timestamp AS create_date,
           f.modification_timestamp AS update_date, c.account_key, s.approval_key, k.category_key,
           f.quote_amount, f.base_amount, CAST(NULL AS DECIMAL(18, 6)) AS current_balance,
           f.execution_price, d.direction_key, t.operation_key, f.executed_amount,
           f.total_quote_executed AS gross_amount, f.fee_amount, p.provider_key,
           f.provider_quoted_price, f.provider_fee,
           CASE WHEN k.category_key = 19 AND f.order_direction = 'BUY'
                     THEN CAST(f.base_amount AS DOUBLE)
                          - CAST(f.fee_amount AS DOUBLE) / NULLIF(CAST(f.execution_price AS DOUBLE), 0)
                WHEN k.category_key = 18 AND f.order_direction = 'BUY' THEN CAST(f.base_amount AS DOUBLE)
                WHEN k.category_key IN (18, 19) AND f.order_direction = 'SELL' THEN -CAST(f.base_amount AS DOUBLE)
           END AS net_position_change,
           f.run_key_ref,
           s.status_code, d.direction_code, k.product_type
    FROM feed_first f
    JOIN dim_customer c ON f.user_identifier IS NOT DISTINCT FROM c.user_identifier
    JOIN dim_status s ON f.status_code IS NOT DISTINCT FROM s.status_code
    JOIN dim_category k ON trim(f.base_currency) IS NOT DISTINCT FROM k.product_type
                       AND trim(f.market_symbol) IS NOT DISTINCT FROM k.category_level_3
                       AND trim(f.time_validity) IS NOT DISTINCT FROM k.category_level_4
    JOIN dim_side d ON f.order_direction IS NOT DISTINCT FROM d.direction_code
    JOIN dim_order_type t ON f.order_type IS NOT DISTINCT FROM t.operation_code
    JOIN dim_provider p ON f.liquidity_provider IS NOT DISTINCT FROM p.provider_code
),
fact_orders AS (
    SELECT * EXCLUDE (status_code, direction_code, product_type) FROM fact_wide
),
completed_rows AS (
    SELECT *, CAST(create_date AS DATE) AS day FROM fact_wide WHERE status_code = 1
)
