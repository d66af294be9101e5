SELECT p.* FROM dish_prices p
WHERE p.dishes_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes d WHERE d.object_id = p.dishes_id)
