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
), admitted AS (
    SELECT DISTINCT r.record_id FROM rows_seq r JOIN firsts f ON r.record_id = f.record_id AND r.seq = f.seq
    WHERE r.high_water IS NULL OR r.creation_timestamp > r.high_water
), first_copy AS (
    SELECT record_id, run_key_ref FROM (
        SELECT record_id, run_key_ref, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, run_key_ref) AS rn
        FROM order_feed) WHERE rn = 1
)
SELECT f.record_id, min(f.creation_timestamp) AS creation_timestamp, min(f.loaded_at) AS first_loaded_at,
       min(c.run_key_ref) AS run_key_ref
FROM order_feed f JOIN first_copy c USING (record_id)
WHERE f.record_id NOT IN (SELECT record_id FROM admitted)
GROUP BY f.record_id
