SELECT o.order_id, o.city_id, count(i.order_id) AS lines, sum(i.count)::bigint AS units
FROM (SELECT DISTINCT order_id, city_id FROM food_orders) o LEFT JOIN order_items i ON i.order_id = o.order_id GROUP BY ALL
