WITH f AS (
    SELECT i.order_id, i.item, i.count,
        i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = i.order_id) AS no_order,
        i.item IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes d WHERE d.object_id = i.item) AS no_dish
    FROM order_items i)
SELECT order_id, item, count,
    CASE WHEN no_order AND no_dish THEN 'both' WHEN no_order THEN 'order' ELSE 'dish' END AS missing
FROM f WHERE no_order OR no_dish
