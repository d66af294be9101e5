SELECT order_id FROM food_orders WHERE order_dt > TIMESTAMP '2023-12-31 00:00:00'
