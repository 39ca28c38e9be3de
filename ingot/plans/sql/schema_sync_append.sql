SELECT record_id, creation_timestamp, modification_timestamp, deletion_timestamp, user_identifier,
       user_email, status_code, quote_currency, base_currency, quote_amount, base_amount,
       execution_price, order_direction, market_symbol, order_type, executed_amount,
       total_quote_executed, time_validity, fee_amount, provider_quoted_price, provider_fee,
       CAST(NULL AS VARCHAR) AS client_order_ref, liquidity_provider, provider_response,
       CAST(NULL AS DATE) AS settlement_date
FROM order_feed
UNION ALL
SELECT * FROM order_source
