SELECT id, name, hire_datetime, department_id, job_id FROM hired_employees
