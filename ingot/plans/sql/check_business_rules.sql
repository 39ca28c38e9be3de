-- uses: warehouse
SELECT 'gross_ge_fee' AS rule_name, natural_key FROM fact_orders WHERE gross_amount < fee_amount
UNION ALL SELECT 'executed_le_base', natural_key FROM fact_orders WHERE executed_amount > base_amount
UNION ALL SELECT 'created_not_future', natural_key FROM fact_orders WHERE create_date > TIMESTAMP '2024-04-01 06:00:00'
UNION ALL SELECT 'updated_after_created', natural_key FROM fact_orders WHERE update_date < create_date
