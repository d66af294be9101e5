WITH v AS (
    SELECT DISTINCT dishes_id, price FROM dish_prices
    WHERE date_begin <= DATE '2023-06-30' AND (date_end IS NULL OR date_end >= DATE '2023-06-30'))
SELECT v.dishes_id, d.name, d.rest_id, v.price FROM v LEFT JOIN dishes d ON d.object_id = v.dishes_id
