-- The incremental warehouse after every load run, in DuckDB.
WITH runs AS (
    SELECT run_key_ref, min(loaded_at) AS first_loaded_at, max(creation_timestamp) AS max_created
    FROM order_feed GROUP BY run_key_ref
), ordered_runs AS (
    SELECT *, row_number() OVER (ORDER BY first_loaded_at, run_key_ref) AS seq FROM runs
), marks AS (
    SELECT a.run_key_ref, a.seq, (SELECT max(b.max_created) FROM ordered_runs b WHERE b.seq < a.seq) AS high_water
    FROM ordered_runs a
), seq_feed AS (
    SELECT f.*, m.seq, m.high_water FROM order_feed f JOIN marks m USING (run_key_ref)
), customer_first AS (
    SELECT user_identifier, min(seq) AS first_seq FROM seq_feed GROUP BY user_identifier
), customer_email AS (
    SELECT user_identifier, user_email FROM (
        SELECT s.user_identifier, s.user_email,
               row_number() OVER (PARTITION BY s.user_identifier
                                  ORDER BY s.creation_timestamp, s.record_id, s.loaded_at, s.run_key_ref) AS rn
        FROM seq_feed s JOIN customer_first c
          ON s.user_identifier IS NOT DISTINCT FROM c.user_identifier AND s.seq = c.first_seq
        WHERE s.user_email IS NOT NULL)
    WHERE rn = 1
), dim_customer_incremental AS (
    SELECT CAST(row_number() OVER (ORDER BY c.first_seq, c.user_identifier NULLS FIRST) AS BIGINT) AS account_key,
           c.user_identifier, e.user_email
    FROM customer_first c LEFT JOIN customer_email e ON c.user_identifier IS NOT DISTINCT FROM e.user_identifier
), category_rows AS (
    SELECT seq, trim(base_currency) AS p, trim(market_symbol) AS s, trim(time_validity) AS v,
           trim(quote_currency) AS q
    FROM seq_feed
), category_first AS (
    SELECT p, s, v, min(seq) AS first_seq FROM category_rows GROUP BY p, s, v
), dim_category_incremental AS (
    SELECT CAST(row_number() OVER (ORDER BY f.first_seq, f.p NULLS FIRST, f.s NULLS FIRST, f.v NULLS FIRST) AS BIGINT)
               AS category_key,
           f.p AS product_type, f.p AS category_level_1,
           (SELECT min(r.q) FROM category_rows r
            WHERE r.seq = f.first_seq AND r.p IS NOT DISTINCT FROM f.p AND r.s IS NOT DISTINCT FROM f.s
              AND r.v IS NOT DISTINCT FROM f.v) AS category_level_2,
           f.s AS category_level_3, f.v AS category_level_4
    FROM category_first f
), code_first AS (
    SELECT 'status' AS dim, CAST(status_code AS VARCHAR) AS code, min(seq) AS first_seq FROM seq_feed GROUP BY 2
    UNION ALL SELECT 'side', order_direction, min(seq) FROM seq_feed GROUP BY 2
    UNION ALL SELECT 'type', order_type, min(seq) FROM seq_feed GROUP BY 2
    UNION ALL SELECT 'provider', liquidity_provider, min(seq) FROM seq_feed GROUP BY 2
), code_keys AS (
    SELECT dim, code, first_seq,
           CAST(row_number() OVER (PARTITION BY dim ORDER BY first_seq, code NULLS FIRST) AS BIGINT) AS k
    FROM code_first
), status_keys AS (
    SELECT dim, code, first_seq,
           CAST(row_number() OVER (ORDER BY first_seq, CAST(code AS INTEGER) NULLS FIRST) AS BIGINT) AS k
    FROM code_first WHERE dim = 'status'
), arrivals AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY seq, loaded_at, run_key_ref) AS rn
        FROM seq_feed)
    WHERE rn = 1
), fact_base AS (
    SELECT a.*, (a.high_water IS NOT NULL AND a.creation_timestamp <= a.high_water) AS is_late,
           c.account_key, st.k AS approval_key, cat.category_key, sd.k AS direction_key, ty.k AS operation_key,
           pr.k AS provider_key
    FROM arrivals a
    JOIN dim_customer_incremental c ON a.user_identifier IS NOT DISTINCT FROM c.user_identifier
    JOIN status_keys st ON CAST(a.status_code AS VARCHAR) IS NOT DISTINCT FROM st.code
    JOIN dim_category_incremental cat ON trim(a.base_currency) IS NOT DISTINCT FROM cat.product_type
         AND trim(a.market_symbol) IS NOT DISTINCT FROM cat.category_level_3
         AND trim(a.time_validity) IS NOT DISTINCT FROM cat.category_level_4
    JOIN code_keys sd ON sd.dim = 'side' AND a.order_direction IS NOT DISTINCT FROM sd.code
    JOIN code_keys ty ON ty.dim = 'type' AND a.order_type IS NOT DISTINCT FROM ty.code
    JOIN code_keys pr ON pr.dim = 'provider' AND a.liquidity_provider IS NOT DISTINCT FROM pr.code
), fact_columns AS (
    SELECT seq, is_late, record_id AS natural_key, creation_timestamp AS create_date,
           modification_timestamp AS update_date, account_key, approval_key, category_key, quote_amount,
           base_amount, CAST(NULL AS DECIMAL(18, 6)) AS current_balance, execution_price, direction_key,
           operation_key, executed_amount, total_quote_executed AS gross_amount, fee_amount, provider_key,
           provider_quoted_price, provider_fee,
           CASE WHEN category_key = 19 AND order_direction = 'BUY'
                     THEN CAST(base_amount AS DOUBLE)
                          - CAST(fee_amount AS DOUBLE) / NULLIF(CAST(execution_price AS DOUBLE), 0)
                WHEN category_key = 18 AND order_direction = 'BUY' THEN CAST(base_amount AS DOUBLE)
                WHEN category_key IN (18, 19) AND order_direction = 'SELL' THEN -CAST(base_amount AS DOUBLE)
           END AS net_position_change, run_key_ref
    FROM fact_base
), fact_orders_incremental AS (
    SELECT CAST(row_number() OVER (ORDER BY seq, create_date, natural_key) AS BIGINT) AS id,
           * EXCLUDE (seq, is_late)
    FROM fact_columns WHERE NOT is_late
), fact_orders_admit_late AS (
    SELECT CAST(row_number() OVER (ORDER BY seq, create_date, natural_key) AS BIGINT) AS id,
           * EXCLUDE (seq, is_late)
    FROM fact_columns
)
