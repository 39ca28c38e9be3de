-- uses: warehouse
SELECT 'quote_amount' AS column_name, natural_key, quote_amount AS value FROM fact_orders WHERE quote_amount < 0
UNION ALL SELECT 'base_amount', natural_key, base_amount FROM fact_orders WHERE base_amount < 0
UNION ALL SELECT 'execution_price', natural_key, execution_price FROM fact_orders WHERE execution_price < 0
UNION ALL SELECT 'executed_amount', natural_key, executed_amount FROM fact_orders WHERE executed_amount < 0
UNION ALL SELECT 'gross_amount', natural_key, gross_amount FROM fact_orders WHERE gross_amount < 0
UNION ALL SELECT 'fee_amount', natural_key, fee_amount FROM fact_orders WHERE fee_amount < 0
UNION ALL SELECT 'provider_fee', natural_key, provider_fee FROM fact_orders WHERE provider_fee < 0
