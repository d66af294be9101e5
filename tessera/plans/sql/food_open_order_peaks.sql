WITH t AS (
    SELECT order_id, min(status_dt) FILTER (WHERE status_id = 1) AS a, min(status_dt) FILTER (WHERE status_id IN (5, 6, 7)) AS b
    FROM order_statuses GROUP BY order_id),
o AS (
    SELECT a, b, c.city_id, unnest(generate_series(a::date::timestamp, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM t LEFT JOIN (SELECT order_id, max(city_id) AS city_id FROM food_orders GROUP BY order_id) c USING (order_id) WHERE b > a),
m AS (SELECT DISTINCT city_id, day, greatest(a, day) AS moment FROM o),
n AS (
    SELECT m.city_id, m.day, moment, count(*) AS open
    FROM m JOIN o ON m.city_id IS NOT DISTINCT FROM o.city_id AND m.day = o.day AND a <= moment AND moment < b GROUP BY ALL)
SELECT city_id, day::date AS day, open AS peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY city_id, day ORDER BY open DESC, moment) = 1
