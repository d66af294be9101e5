SELECT d.rest_id, avg(p.price)::double AS avg
FROM dish_prices p JOIN dishes d ON p.dishes_id = d.object_id
WHERE p.date_begin <= DATE '2023-06-30' AND (p.date_end IS NULL OR p.date_end >= DATE '2023-06-30')
GROUP BY d.rest_id
