SELECT 'departments' AS table_name, max(id) AS max_id, coalesce(max(id) + 1, 13) AS next_id
FROM departments
UNION ALL
SELECT 'jobs', max(id), coalesce(max(id) + 1, 184) FROM jobs
UNION ALL
SELECT 'hired_employees', max(id), coalesce(max(id) + 1, 2000) FROM hired_employees
