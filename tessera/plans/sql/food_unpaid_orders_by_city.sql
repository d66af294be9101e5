WITH unpaid AS (
    SELECT o.* FROM food_orders o
    WHERE NOT EXISTS (SELECT 1 FROM order_statuses p WHERE p.order_id = o.order_id AND p.status_id = 2)),
cities AS (SELECT DISTINCT city_id FROM food_orders),
a AS (SELECT city_id, count(*) AS n FROM unpaid GROUP BY city_id),
b AS (SELECT u.city_id, count(*) AS n FROM unpaid u JOIN order_statuses s ON s.order_id = u.order_id GROUP BY u.city_id)
SELECT c.city_id, coalesce(a.n, 0) AS unpaid_orders, coalesce(b.n, 0) AS unpaid_status_rows
FROM cities c
LEFT JOIN a ON a.city_id IS NOT DISTINCT FROM c.city_id
LEFT JOIN b ON b.city_id IS NOT DISTINCT FROM c.city_id
