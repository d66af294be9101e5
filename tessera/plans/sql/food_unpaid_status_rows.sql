SELECT count(*) AS count
FROM order_statuses s JOIN food_orders o ON s.order_id = o.order_id
WHERE o.city_id = 1
  AND NOT EXISTS (SELECT 1 FROM order_statuses p WHERE p.order_id = o.order_id AND p.status_id = 2)
