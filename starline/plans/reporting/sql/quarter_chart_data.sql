SELECT 'q' || h.number AS quarter, d.department,
       count(*) FILTER (quarter(h.hire_datetime) = h.number) AS hires
FROM (SELECT *, unnest([1, 2, 3, 4]) AS number FROM hired_employees) h
JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
WHERE year(h.hire_datetime) = 2021
GROUP BY d.department, h.number
