WITH first_order AS (
    SELECT user_id, date_trunc('month', min(order_dt))::date AS cohort
    FROM food_orders WHERE user_id IS NOT NULL AND order_dt IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first_order GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, order_dt)::int AS months_since, count(DISTINCT user_id) AS customers,
    any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) / any_value(cohort_size) AS share
FROM food_orders JOIN first_order USING (user_id) JOIN sizes USING (cohort)
WHERE order_dt IS NOT NULL
GROUP BY ALL
