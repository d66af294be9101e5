WITH h AS (
    SELECT month(work_date) AS month, employee_id, sum(work_hours)::bigint AS worked_hours
    FROM work_logs
    WHERE work_date >= DATE '2023-01-01' AND work_date < DATE '2024-01-01'
      AND is_paid = false AND required_review = false
    GROUP BY month(work_date), employee_id)
SELECT h.month::int AS month, e.id, e.name AS employee, h.worked_hours,
    (CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
          ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END)::decimal(20,2) AS salary
FROM h JOIN employees e ON h.employee_id = e.id
