-- uses: warehouse
, with_user AS (
    SELECT f.*, c.user_identifier FROM fact_orders f LEFT JOIN dim_customer c USING (account_key)
), cols AS (
    SELECT natural_key, unnest([
        CASE WHEN id IS NULL THEN 'id' END, CASE WHEN natural_key IS NULL THEN 'natural_key' END,
        CASE WHEN create_date IS NULL THEN 'create_date' END, CASE WHEN quote_amount IS NULL THEN 'quote_amount' END,
        CASE WHEN base_amount IS NULL THEN 'base_amount' END, CASE WHEN execution_price IS NULL THEN 'execution_price' END,
        CASE WHEN executed_amount IS NULL THEN 'executed_amount' END, CASE WHEN gross_amount IS NULL THEN 'gross_amount' END,
        CASE WHEN fee_amount IS NULL THEN 'fee_amount' END, CASE WHEN account_key IS NULL THEN 'account_key' END,
        CASE WHEN approval_key IS NULL THEN 'approval_key' END, CASE WHEN category_key IS NULL THEN 'category_key' END,
        CASE WHEN direction_key IS NULL THEN 'direction_key' END, CASE WHEN operation_key IS NULL THEN 'operation_key' END,
        CASE WHEN provider_key IS NULL THEN 'provider_key' END, CASE WHEN user_identifier IS NULL THEN 'user_identifier' END
    ]) AS column_name
    FROM with_user
)
SELECT column_name, natural_key FROM cols WHERE column_name IS NOT NULL
