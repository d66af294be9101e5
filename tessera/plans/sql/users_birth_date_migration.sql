SELECT lower(trim(user_id)) AS user_id, first_name, last_name, city_id, gender,
    try_strptime(birth_date, '%Y-%m-%d')::date AS birth_date
FROM app_users
