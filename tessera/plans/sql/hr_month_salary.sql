WITH h AS (
    SELECT employee_id, sum(work_hours)::bigint AS worked_hours
    FROM work_logs
    WHERE work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
      AND is_paid = false AND required_review = false
    GROUP BY employee_id)
SELECT e.id, e.name AS employee, h.worked_hours,
    (CASE WHEN h.worked_hours <= 160 THEN h.worked_hours * e.rate
          ELSE 160 * e.rate + (h.worked_hours - 160) * e.rate * 1.25 END)::decimal(20,2) AS salary
FROM h JOIN employees e ON h.employee_id = e.id
