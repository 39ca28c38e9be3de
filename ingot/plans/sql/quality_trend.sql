WITH runs AS (
    SELECT run_key_ref, row_number() OVER (ORDER BY min(loaded_at), run_key_ref) AS run_seq FROM order_feed GROUP BY run_key_ref
), tagged AS (
    SELECT run_seq, unnest([
        CASE WHEN record_id IS NULL THEN 'not_null:record_id' END,
        CASE WHEN creation_timestamp IS NULL THEN 'not_null:creation_timestamp' END,
        CASE WHEN user_identifier IS NULL THEN 'not_null:user_identifier' END,
        CASE WHEN user_email IS NULL THEN 'not_null:user_email' END,
        CASE WHEN quote_amount IS NULL THEN 'not_null:quote_amount' END,
        CASE WHEN base_amount IS NULL THEN 'not_null:base_amount' END,
        CASE WHEN execution_price IS NULL THEN 'not_null:execution_price' END,
        CASE WHEN market_symbol IS NULL THEN 'not_null:market_symbol' END,
        CASE WHEN executed_amount IS NULL THEN 'not_null:executed_amount' END,
        CASE WHEN total_quote_executed IS NULL THEN 'not_null:total_quote_executed' END,
        CASE WHEN fee_amount IS NULL THEN 'not_null:fee_amount' END,
        CASE WHEN liquidity_provider IS NULL THEN 'not_null:liquidity_provider' END,
        CASE WHEN status_code NOT IN (0, 1, 2) THEN 'accepted:status_code' END,
        CASE WHEN quote_currency NOT IN ('USD', 'EUR', 'GBP') THEN 'accepted:quote_currency' END,
        CASE WHEN base_currency NOT IN ('GOLD', 'SILVER') THEN 'accepted:base_currency' END,
        CASE WHEN order_direction NOT IN ('BUY', 'SELL') THEN 'accepted:order_direction' END,
        CASE WHEN order_type NOT IN ('MARKET', 'LIMIT') THEN 'accepted:order_type' END,
        CASE WHEN time_validity NOT IN ('GTC', 'IOC', 'FOK') THEN 'accepted:time_validity' END,
        CASE WHEN quote_amount < 0 THEN 'nonnegative:quote_amount' END,
        CASE WHEN base_amount < 0 THEN 'nonnegative:base_amount' END,
        CASE WHEN execution_price < 0 THEN 'nonnegative:execution_price' END,
        CASE WHEN executed_amount < 0 THEN 'nonnegative:executed_amount' END,
        CASE WHEN total_quote_executed < 0 THEN 'nonnegative:total_quote_executed' END,
        CASE WHEN fee_amount < 0 THEN 'nonnegative:fee_amount' END,
        CASE WHEN provider_fee < 0 THEN 'nonnegative:provider_fee' END,
        CASE WHEN total_quote_executed < fee_amount THEN 'gross_ge_fee' END,
        CASE WHEN executed_amount > base_amount THEN 'executed_le_base' END,
        CASE WHEN modification_timestamp < creation_timestamp THEN 'modified_ge_created' END,
        CASE WHEN creation_timestamp > TIMESTAMP '2024-04-01 06:00:00' THEN 'created_le_as_of' END
    ]) AS rule_name
    FROM order_feed JOIN runs USING (run_key_ref)
), names AS (
    SELECT unnest([
        'not_null:record_id',
        'not_null:creation_timestamp',
        'not_null:user_identifier',
        'not_null:user_email',
        'not_null:quote_amount',
        'not_null:base_amount',
        'not_null:execution_price',
        'not_null:market_symbol',
        'not_null:executed_amount',
        'not_null:total_quote_executed',
        'not_null:fee_amount',
        'not_null:liquidity_provider',
        'accepted:status_code',
        'accepted:quote_currency',
        'accepted:base_currency',
        'accepted:order_direction',
        'accepted:order_type',
        'accepted:time_validity',
        'nonnegative:quote_amount',
        'nonnegative:base_amount',
        'nonnegative:execution_price',
        'nonnegative:executed_amount',
        'nonnegative:total_quote_executed',
        'nonnegative:fee_amount',
        'nonnegative:provider_fee',
        'gross_ge_fee',
        'executed_le_base',
        'modified_ge_created',
        'created_le_as_of',
        'unique:record_id,creation_timestamp'
    ]) AS rule_name
), second_rows AS (
    SELECT run_seq, row_number() OVER (PARTITION BY record_id, creation_timestamp ORDER BY run_seq) AS copy
    FROM order_feed JOIN runs USING (run_key_ref)
), failures AS (
    SELECT run_seq, rule_name FROM tagged WHERE rule_name IS NOT NULL
    UNION ALL
    SELECT run_seq, 'unique:record_id,creation_timestamp' FROM second_rows WHERE copy = 2
), counted AS (
    SELECT run_seq, run_key_ref, rule_name, (SELECT count(*) FROM failures f WHERE f.run_seq = r.run_seq AND f.rule_name = n.rule_name) AS new_failures
    FROM runs r CROSS JOIN names n
)
SELECT run_key_ref, rule_name, new_failures,
       CAST(sum(new_failures) OVER (PARTITION BY rule_name ORDER BY run_seq) AS BIGINT) AS total_failures,
       CASE WHEN new_failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM counted
