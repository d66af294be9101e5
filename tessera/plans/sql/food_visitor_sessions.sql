WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens FROM e),
v AS (SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM o)
SELECT user_id AS visitor, min(ts) AS started, max(ts) AS ended, count(*) AS actions,
    count(*) FILTER (WHERE event_type = 'error') AS errors, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
