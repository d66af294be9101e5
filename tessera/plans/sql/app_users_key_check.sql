WITH c AS (SELECT lower(trim(user_id)) AS user_id, first_name, last_name, city_id, gender, birth_date FROM app_users)
SELECT user_id, count(*) AS n FROM c WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT (first_name, last_name, city_id, gender, birth_date)) > 1
