WITH per_name AS (
    SELECT l.project_id, e.name AS employee, sum(l.work_hours)::bigint AS work_hours
    FROM work_logs l JOIN employees e ON l.employee_id = e.id
    GROUP BY l.project_id, e.name)
SELECT project_id, employee, work_hours, rank::int AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY work_hours DESC NULLS LAST, employee) AS rank
    FROM per_name)
WHERE rank <= 3
