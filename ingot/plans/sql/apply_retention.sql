-- uses: warehouse
SELECT * FROM fact_orders WHERE create_date >= TIMESTAMP '2024-02-15 00:00:00'
