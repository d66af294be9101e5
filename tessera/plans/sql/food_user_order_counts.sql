SELECT user_id, count(*) AS orders FROM food_orders GROUP BY user_id
ORDER BY orders DESC, user_id ASC NULLS FIRST
