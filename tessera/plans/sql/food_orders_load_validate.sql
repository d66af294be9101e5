WITH rows AS (SELECT DISTINCT * FROM food_orders),
dup AS (SELECT order_id FROM rows GROUP BY order_id HAVING count(*) > 1),
known AS (SELECT DISTINCT lower(trim(user_id)) AS u FROM app_users)
SELECT order_id, 'duplicate_key' AS rule FROM rows WHERE order_id IN (SELECT order_id FROM dup)
UNION ALL
SELECT order_id, 'null_field' FROM rows WHERE order_dt IS NULL OR final_cost IS NULL
UNION ALL
SELECT order_id, 'unknown_user' FROM rows
WHERE user_id IS NOT NULL AND lower(user_id) NOT IN (SELECT u FROM known WHERE u IS NOT NULL)
