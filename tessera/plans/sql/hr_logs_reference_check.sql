WITH flagged AS (
    SELECT l.employee_id, l.project_id, l.work_date, l.work_hours,
        l.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = l.employee_id) AS no_emp,
        l.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = l.project_id) AS no_proj
    FROM work_logs l)
SELECT employee_id, project_id, work_date, work_hours,
    CASE WHEN no_emp AND no_proj THEN 'both' WHEN no_emp THEN 'employee' ELSE 'project' END AS missing
FROM flagged WHERE no_emp OR no_proj
