SELECT CAST(year(hire_datetime) AS INTEGER) AS hire_year, department_id,
       count(*) AS hires, count(DISTINCT job_id) AS jobs,
       min(hire_datetime) AS first_hire, max(hire_datetime) AS last_hire
FROM hired_employees
GROUP BY ALL
