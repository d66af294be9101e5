SELECT * FROM order_statuses
