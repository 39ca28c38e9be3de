WITH runs AS (
    SELECT run_key_ref, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM order_feed GROUP BY run_key_ref
), pairs AS (
    SELECT DISTINCT f.record_id, f.run_key_ref, r.first_loaded_at
    FROM order_feed f JOIN runs r USING (run_key_ref)
), reloaded AS (
    SELECT p.run_key_ref, count(*) AS n FROM pairs p
    WHERE EXISTS (SELECT 1 FROM pairs q WHERE q.record_id = p.record_id AND q.first_loaded_at < p.first_loaded_at)
    GROUP BY p.run_key_ref
)
SELECT f.run_key_ref, count(*) AS rows_loaded, count(DISTINCT f.record_id) AS distinct_orders,
       coalesce(max(x.n), 0) AS reloaded_orders, min(f.loaded_at) AS first_loaded_at,
       max(f.loaded_at) AS last_loaded_at, min(f.creation_timestamp) AS min_created,
       max(f.creation_timestamp) AS max_created
FROM order_feed f LEFT JOIN reloaded x USING (run_key_ref)
GROUP BY f.run_key_ref
