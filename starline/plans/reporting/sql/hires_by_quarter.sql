SELECT d.department, j.job,
       count(*) FILTER (quarter(h.hire_datetime) = 1) AS q1,
       count(*) FILTER (quarter(h.hire_datetime) = 2) AS q2,
       count(*) FILTER (quarter(h.hire_datetime) = 3) AS q3,
       count(*) FILTER (quarter(h.hire_datetime) = 4) AS q4
FROM hired_employees h
JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
WHERE year(h.hire_datetime) = 2021
GROUP BY ALL
ORDER BY d.department, j.job
