WITH rep AS (SELECT DISTINCT * FROM cafe_reports),
clean AS (SELECT * FROM rep WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')),
rest AS (
    SELECT DISTINCT c.cafe_name AS name, c.longitude, c.latitude, c.type, m.menu
    FROM (SELECT DISTINCT cafe_name, longitude, latitude, type FROM clean) c
    JOIN cafe_menus m ON m.cafe_name = c.cafe_name),
rest_k AS (SELECT *, md5(name || '|' || longitude::varchar || '|' || latitude::varchar || '|' || type || '|' || menu) AS rkey FROM rest),
fact_rows AS (
    SELECT cl.report_date, r.rkey, r.name, r.type, r.longitude, r.latitude, cl.avg_check, cl.manager
    FROM clean cl JOIN rest_k r ON cl.cafe_name = r.name),
fact AS (SELECT * FROM fact_rows QUALIFY count(*) OVER (PARTITION BY report_date, rkey) = 1)
, menu_rows AS (SELECT rkey, name, menu::json AS m FROM rest_k),
cats AS (
    SELECT mr.rkey, mr.name, j.key AS category, j.value AS dishes
    FROM menu_rows mr, json_each(mr.m) j
    QUALIFY row_number() OVER (PARTITION BY mr.rkey, j.key ORDER BY j.id DESC) = 1),
pizzas AS (
    SELECT c.rkey, c.name, d.key AS pizza_name, d.value AS price
    FROM cats c, json_each(c.dishes) d
    WHERE c.category = 'Пицца'
    QUALIFY row_number() OVER (PARTITION BY c.rkey, d.key ORDER BY d.id DESC) = 1),
pizza_lists AS (SELECT rkey, name FROM cats WHERE category = 'Пицца')
, counts AS (
    SELECT pl.name, (SELECT count(*) FROM pizzas p WHERE p.rkey = pl.rkey) AS n FROM pizza_lists pl),
per_name AS (SELECT name, sum(n)::bigint AS pizza_count FROM counts GROUP BY name)
SELECT * FROM per_name WHERE pizza_count = (SELECT max(pizza_count) FROM per_name)
