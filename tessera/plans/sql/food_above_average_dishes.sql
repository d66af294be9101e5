WITH t AS (SELECT item, sum(count) AS total FROM order_items GROUP BY item),
m AS (SELECT sum(total)::double / count(*) AS mean FROM t)
SELECT d.name, sum(t.total)::bigint AS orders_quantity
FROM t JOIN dishes d ON d.object_id = t.item, m
WHERE t.total > m.mean
GROUP BY d.name
ORDER BY orders_quantity DESC
