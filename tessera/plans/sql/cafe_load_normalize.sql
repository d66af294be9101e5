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
SELECT report_date, name, type, longitude, latitude, avg_check FROM fact
