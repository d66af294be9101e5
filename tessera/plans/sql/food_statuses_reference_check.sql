SELECT s.* FROM order_statuses s
WHERE s.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = s.order_id)
