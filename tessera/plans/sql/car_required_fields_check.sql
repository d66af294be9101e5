WITH parts AS (
    SELECT id, auto, discount,
        split_part(auto, ' ', 1) AS brand,
        CASE WHEN strpos(split_part(auto, ',', 1), ' ') > 0
             THEN trim(substr(split_part(auto, ',', 1), strpos(split_part(auto, ',', 1), ' ')))
             ELSE trim(split_part(auto, ',', 1)) END AS model
    FROM car_sales_raw)
SELECT id, 'model' AS rule FROM parts WHERE auto IS NULL OR model IS NULL OR model = ''
UNION ALL
SELECT id, 'brand' FROM parts WHERE auto IS NULL OR brand IS NULL OR brand = ''
UNION ALL
SELECT id, 'discount' FROM parts WHERE discount IS NULL
