SELECT order_dt FROM food_orders WHERE order_id = 1
