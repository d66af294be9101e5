WITH l AS (
    SELECT *, NOT is_paid AND NOT required_review AS payable FROM work_logs
    WHERE work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'),
h AS (
    SELECT employee_id, sum(work_hours) AS total, sum(work_hours) FILTER (WHERE payable) AS worked,
        coalesce(sum(work_hours) FILTER (WHERE is_paid), 0) AS earlier
    FROM l GROUP BY employee_id),
p AS (
    SELECT e.id, e.name AS employee, h.*,
        (CASE WHEN worked <= 160 THEN worked * rate ELSE 160 * rate + (worked - 160) * rate * 1.25 END)::decimal(20,2) AS salary
    FROM employees e JOIN h ON h.employee_id = e.id)
SELECT id, employee, CASE WHEN salary IS NULL THEN 0 ELSE worked END::bigint AS paid_hours, salary, earlier::bigint AS earlier_hours,
    (coalesce(total, 0) - earlier - CASE WHEN salary IS NULL THEN 0 ELSE worked END)::bigint AS held_hours
FROM p
