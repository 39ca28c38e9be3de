WITH last_row AS (
    SELECT creation_timestamp AS ts, record_id AS id FROM order_feed ORDER BY creation_timestamp DESC, record_id DESC LIMIT 1
), due AS (
    SELECT DISTINCT record_id
    FROM (SELECT record_id, creation_timestamp FROM order_feed UNION ALL SELECT record_id, creation_timestamp FROM order_source), last_row
    WHERE creation_timestamp >= TIMESTAMP '2024-03-27' AND (creation_timestamp, record_id) <= (ts, id)
), landed AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
           row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, run_key_ref DESC) AS newest
    FROM order_feed SEMI JOIN due USING (record_id)
), compared AS (
    SELECT record_id, list_filter([
        CASE WHEN l.base_amount IS DISTINCT FROM s.base_amount THEN 'base_amount' END,
        CASE WHEN l.base_currency IS DISTINCT FROM s.base_currency THEN 'base_currency' END,
        CASE WHEN l.creation_timestamp IS DISTINCT FROM s.creation_timestamp THEN 'creation_timestamp' END,
        CASE WHEN l.fee_amount IS DISTINCT FROM s.fee_amount THEN 'fee_amount' END,
        CASE WHEN l.order_direction IS DISTINCT FROM s.order_direction THEN 'order_direction' END,
        CASE WHEN l.status_code IS DISTINCT FROM s.status_code THEN 'status_code' END,
        CASE WHEN l.user_identifier IS DISTINCT FROM s.user_identifier THEN 'user_identifier' END], lambda x: x IS NOT NULL) AS columns
    FROM landed l JOIN order_source s USING (record_id) WHERE newest = 1
)
SELECT record_id, 'missing' AS problem, CAST(NULL AS VARCHAR[]) AS changed_columns FROM due ANTI JOIN order_feed USING (record_id)
UNION ALL SELECT record_id, 'vanished', NULL FROM due ANTI JOIN order_source USING (record_id)
UNION ALL SELECT record_id, 'repeated', NULL FROM landed WHERE newest = 1 AND copies > 1
UNION ALL SELECT record_id, 'changed', columns FROM compared WHERE len(columns) > 0
