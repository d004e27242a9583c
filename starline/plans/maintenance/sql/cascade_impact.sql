SELECT 'departments' AS table_name, x.id, d.department AS name, count(h.id) AS hires,
       count(*) FILTER (year(h.hire_datetime) = 2021) AS hires_2021,
       count(*) FILTER (
           h.job_id IN (SELECT id FROM jobs SEMI JOIN dimension_deletes ON job_id = id)
       ) AS shared_hires
FROM (SELECT DISTINCT department_id AS id FROM dimension_deletes) x
LEFT JOIN departments d ON d.id = x.id
LEFT JOIN hired_employees h ON h.department_id = d.id
WHERE x.id IS NOT NULL
GROUP BY x.id, d.department
UNION ALL
SELECT 'jobs', x.id, j.job, count(h.id),
       count(*) FILTER (year(h.hire_datetime) = 2021),
       count(*) FILTER (
           h.department_id IN (
               SELECT id FROM departments SEMI JOIN dimension_deletes ON department_id = id
           )
       )
FROM (SELECT DISTINCT job_id AS id FROM dimension_deletes) x
LEFT JOIN jobs j ON j.id = x.id
LEFT JOIN hired_employees h ON h.job_id = j.id
WHERE x.id IS NOT NULL
GROUP BY x.id, j.job
