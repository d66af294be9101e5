SELECT (count(*) FILTER (WHERE price > 1000.00))::double / count(*) AS share
FROM dish_prices WHERE date_end IS NULL
