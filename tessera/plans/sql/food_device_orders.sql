SELECT lower(trim(device_type)) AS device, count(*) AS orders, sum(final_cost)::decimal(24,2) AS revenue
FROM food_orders
GROUP BY 1
ORDER BY orders DESC, device ASC NULLS LAST
