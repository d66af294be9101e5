WITH menu_rows AS (SELECT row_number() OVER () AS rid, cafe_name, menu::json AS m FROM cafe_menus),
cats AS (
    SELECT mr.rid, mr.cafe_name, j.key AS category, j.value AS dishes
    FROM menu_rows mr, json_each(mr.m) j
    QUALIFY row_number() OVER (PARTITION BY mr.rid, j.key ORDER BY j.id DESC) = 1)
SELECT c.cafe_name, c.category, d.key AS dish_name, d.value::varchar::decimal(12,2) AS price
FROM cats c, json_each(c.dishes) d
QUALIFY row_number() OVER (PARTITION BY c.rid, c.category, d.key ORDER BY d.id DESC) = 1
