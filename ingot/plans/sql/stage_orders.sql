SELECT record_id AS financial_event_id, creation_timestamp AS created_at,
       modification_timestamp AS modified_at, deletion_timestamp AS deleted_at, user_identifier,
       user_email, status_code, quote_currency, base_currency, market_symbol AS trading_pair,
       quote_amount, base_amount, execution_price, executed_amount, total_quote_executed,
       order_direction, order_type, time_validity, fee_amount, provider_fee, provider_quoted_price,
       liquidity_provider, provider_response, loaded_at, 'order_feed' AS source_relation, run_key_ref
FROM order_feed
