WITH clean AS (
    SELECT DISTINCT * FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))
SELECT cafe_name, count(DISTINCT (longitude, latitude)) AS positions,
    min(report_date) AS first_report, max(report_date) AS last_report
FROM clean GROUP BY cafe_name HAVING count(DISTINCT (longitude, latitude)) > 1
