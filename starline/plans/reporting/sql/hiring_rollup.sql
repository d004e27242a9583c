SELECT CAST(3 - grouping(hire_year) - grouping(department) - grouping(job) AS INTEGER) AS depth,
       hire_year, department, job,
       count(*) FILTER (quarter(h.hire_datetime) = 1) AS q1,
       count(*) FILTER (quarter(h.hire_datetime) = 2) AS q2,
       count(*) FILTER (quarter(h.hire_datetime) = 3) AS q3,
       count(*) FILTER (quarter(h.hire_datetime) = 4) AS q4,
       count(*) AS hires
FROM (SELECT *, CAST(year(hire_datetime) AS INTEGER) AS hire_year FROM hired_employees) h
JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
GROUP BY ROLLUP (hire_year, department, job)
HAVING count(*) > 0
