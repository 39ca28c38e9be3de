-- uses: replay
SELECT * FROM fact_orders_admit_late
