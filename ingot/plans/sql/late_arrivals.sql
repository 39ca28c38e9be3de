WITH runs AS (
    SELECT run_key_ref, min(loaded_at) AS first_loaded_at, max(creation_timestamp) AS max_created
    FROM order_feed GROUP BY run_key_ref
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY first_loaded_at, run_key_ref) AS seq FROM runs
), marks AS (
    SELECT a.run_key_ref, a.seq, (SELECT max(b.max_created) FROM ordered b WHERE b.seq < a.seq) AS high_water
    FROM ordered a
), rows_seq AS (
    SELECT f.*, m.seq, m.high_water FROM order_feed f JOIN marks m USING (run_key_ref)
), firsts AS (
    SELECT record_id, min(seq) AS seq FROM rows_seq GROUP BY record_id
)
SELECT r.record_id, min(r.creation_timestamp) AS creation_timestamp, min(r.run_key_ref) AS run_key_ref,
       min(r.loaded_at) AS loaded_at, min(r.high_water) AS high_water,
       CAST(floor((epoch_us(min(r.high_water)) - epoch_us(min(r.creation_timestamp))) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM rows_seq r JOIN firsts f ON r.record_id = f.record_id AND r.seq = f.seq
WHERE r.high_water IS NOT NULL AND r.creation_timestamp <= r.high_water
GROUP BY r.record_id
