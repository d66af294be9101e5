WITH o AS (
    SELECT order_id, min(order_dt)::date AS day FROM food_orders WHERE order_dt IS NOT NULL GROUP BY order_id),
d AS (SELECT DISTINCT object_id, rest_id FROM dishes),
sold AS (
    SELECT rest_id, day, i.count AS units,
        (SELECT max({'b': p.date_begin, 'p': p.price}) FROM dish_prices p
         WHERE p.dishes_id = i.item AND p.price IS NOT NULL AND p.date_begin <= day
           AND (p.date_end >= day OR p.date_end IS NULL)).p AS price
    FROM order_items i JOIN o USING (order_id) JOIN d ON d.object_id = i.item
    WHERE i.count IS NOT NULL)
SELECT rest_id, date_trunc('month', day)::date AS month, sum(units)::bigint AS units,
    coalesce(sum(units) FILTER (WHERE price IS NULL), 0)::bigint AS unpriced_units,
    sum(units * price)::decimal(24,2) AS revenue
FROM sold GROUP BY ALL
