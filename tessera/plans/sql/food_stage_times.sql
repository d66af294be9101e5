WITH s AS (SELECT DISTINCT order_id, status_id, status_dt FROM order_statuses),
steps AS (
    SELECT order_id, status_id AS to_status, row_number() OVER w AS n, lag(status_id) OVER w AS from_status,
        (epoch_us(status_dt) - epoch_us(lag(status_dt) OVER w)) / 60000000 AS minutes
    FROM s WINDOW w AS (PARTITION BY order_id ORDER BY status_dt NULLS FIRST, status_id NULLS FIRST)),
cities AS (SELECT order_id, min(city_id) AS city_id FROM food_orders GROUP BY order_id)
SELECT city_id, from_status, to_status, count(*) AS steps, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM steps LEFT JOIN cities USING (order_id)
WHERE n > 1
GROUP BY ALL
