WITH j AS (
    SELECT p.price, d.fish, d.meat, d.spicy FROM dish_prices p JOIN dishes d ON p.dishes_id = d.object_id
    WHERE p.date_end IS NULL)
SELECT * FROM (
    SELECT 'average price with fish' AS label, avg(price) FILTER (WHERE fish = 1)::double AS avg FROM j
    UNION ALL SELECT 'average price with meat', avg(price) FILTER (WHERE meat = 1)::double FROM j
    UNION ALL SELECT 'average price of spicy food', avg(price) FILTER (WHERE spicy = 1)::double FROM j)
ORDER BY avg ASC NULLS LAST
