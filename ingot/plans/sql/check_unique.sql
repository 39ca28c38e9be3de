SELECT record_id, count(*) AS occurrences FROM order_feed
WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
