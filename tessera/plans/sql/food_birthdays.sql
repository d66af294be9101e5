SELECT lower(trim(user_id)) AS user_id, first_name, last_name, city_id::bigint AS city_id, gender
FROM app_users
WHERE city_id = 4 AND day(try_strptime(birth_date, '%Y-%m-%d')) = 31 AND month(try_strptime(birth_date, '%Y-%m-%d')) = 12
