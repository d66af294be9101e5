SELECT DISTINCT s.order_id, s.status_id, s.status_dt
FROM order_statuses s
JOIN (SELECT order_id, max(status_dt) AS m FROM order_statuses GROUP BY order_id) l
  ON s.order_id = l.order_id AND s.status_dt = l.m
