WITH a AS (SELECT avg(rate) AS avg_rate FROM employees)
SELECT id, name,
    (CASE WHEN rate < avg_rate THEN (rate // 100) * (102 + 22) ELSE (rate // 100) * (100 + 22) END)::int AS rate
FROM employees, a
