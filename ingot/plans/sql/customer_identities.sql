WITH RECURSIVE contacts AS (
    SELECT DISTINCT user_identifier, 'identifier' AS kind, trim(user_identifier, ' ') AS value
    FROM order_feed WHERE user_identifier IS NOT NULL
    UNION
    SELECT DISTINCT user_identifier, 'email', lower(trim(user_email, ' '))
    FROM order_feed WHERE user_identifier IS NOT NULL AND trim(user_email, ' ') <> ''
), links AS (
    SELECT DISTINCT x.user_identifier AS a, y.user_identifier AS b FROM contacts x JOIN contacts y USING (kind, value)
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT a AS user_identifier, min(b) AS customer_id, count(*) AS customer_accounts FROM reachable GROUP BY a
