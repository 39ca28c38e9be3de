SELECT record_id, creation_timestamp, count(*) AS occurrences FROM order_feed
GROUP BY record_id, creation_timestamp HAVING count(*) > 1
