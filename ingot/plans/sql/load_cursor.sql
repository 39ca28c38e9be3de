SELECT coalesce(max(creation_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS last_creation_timestamp,
       coalesce(max(record_id) FILTER (WHERE creation_timestamp = (SELECT max(creation_timestamp) FROM order_feed)),
                CAST(0 AS BIGINT)) AS last_record_id
FROM order_feed
