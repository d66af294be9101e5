SELECT user_id, (DATE '2024-01-01' - try_strptime(birth_date, '%Y-%m-%d')::date)::int AS days
FROM app_users
WHERE city_id = 1
  AND try_strptime(birth_date, '%Y-%m-%d')::date BETWEEN DATE '2024-01-01' - 3 AND DATE '2024-01-01' + 3
