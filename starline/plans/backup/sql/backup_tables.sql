SELECT 'hired_employees' AS table_name, id, name,
       CASE WHEN hire_datetime = date_trunc('second', hire_datetime)
            THEN strftime(hire_datetime, '%Y-%m-%dT%H:%M:%S+00:00Z')
            ELSE strftime(hire_datetime, '%Y-%m-%dT%H:%M:%S.%f+00:00Z') END AS hire_datetime,
       department_id, job_id
FROM hired_employees
UNION ALL
SELECT 'departments', id, department, NULL, NULL, NULL FROM departments
UNION ALL
SELECT 'jobs', id, job, NULL, NULL, NULL FROM jobs
