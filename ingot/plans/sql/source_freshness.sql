WITH newest AS (SELECT max(creation_timestamp) AS newest_creation FROM order_feed),
aged AS (
    SELECT newest_creation,
           CAST(floor((epoch_us(TIMESTAMP '2024-03-29 13:30:00') - epoch_us(newest_creation)) / 1000000.0) AS BIGINT) AS age_seconds
    FROM newest
)
SELECT newest_creation, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM aged
