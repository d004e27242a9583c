WITH parents AS (
    SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL
    SELECT 'jobs', id, job FROM jobs
), uses AS (
    SELECT 'departments' AS table_name, department_id AS id, hire_datetime FROM hired_employees
    UNION ALL
    SELECT 'jobs', job_id, hire_datetime FROM hired_employees
)
SELECT table_name, id, name, count(hire_datetime) AS other_hires, max(hire_datetime) AS last_hire
FROM parents
LEFT JOIN uses USING (table_name, id)
GROUP BY ALL
HAVING count(*) FILTER (year(hire_datetime) = 2021) = 0
