SELECT id, min(id) OVER equal_hires AS original_id, count(*) OVER equal_hires AS copies
FROM hired_employees
WINDOW equal_hires AS (PARTITION BY name, hire_datetime, department_id, job_id)
QUALIFY id <> original_id
