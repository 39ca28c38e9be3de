SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, run_key_ref) AS copy_rank
    FROM order_feed)
WHERE copy_rank = 1
