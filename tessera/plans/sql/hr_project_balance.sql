WITH s AS (
    SELECT project_id, sum(work_hours)::bigint AS spent, count(DISTINCT employee_id) AS members
    FROM work_logs GROUP BY project_id)
SELECT p.id AS project_id, p.is_active, p.estimated_time, s.spent, coalesce(s.members, 0) AS members,
    p.estimated_time - s.spent AS saved
FROM projects p LEFT JOIN s ON s.project_id = p.id
