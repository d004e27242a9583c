SELECT h.id, h.name, h.hire_datetime, h.department_id, d.department, h.job_id, j.job,
       CAST(year(h.hire_datetime) AS INTEGER) AS hire_year,
       CAST(quarter(h.hire_datetime) AS INTEGER) AS hire_quarter
FROM hired_employees h
JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
