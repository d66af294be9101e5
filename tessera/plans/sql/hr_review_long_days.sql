SELECT l.employee_id, any_value(e.name) AS employee, work_date, sum(work_hours)::bigint AS work_hours,
    count(DISTINCT project_id) AS projects, count(*) FILTER (WHERE required_review IS NOT true) AS newly_flagged
FROM work_logs l LEFT JOIN employees e ON e.id = l.employee_id
GROUP BY l.employee_id, work_date HAVING sum(work_hours) > 16
