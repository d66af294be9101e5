SELECT count(*) AS count FROM food_orders o
WHERE o.city_id = 1
  AND NOT EXISTS (SELECT 1 FROM order_statuses s WHERE s.order_id = o.order_id AND s.status_id = 2)
