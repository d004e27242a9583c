SELECT 'hired_employees' AS table_name, h.*
FROM hired_employees h
ANTI JOIN (SELECT id FROM departments SEMI JOIN dimension_deletes ON department_id = id) d
    ON d.id = h.department_id
ANTI JOIN (SELECT id FROM jobs SEMI JOIN dimension_deletes ON job_id = id) j
    ON j.id = h.job_id
UNION ALL
SELECT 'departments', id, department, NULL, NULL, NULL
FROM departments ANTI JOIN dimension_deletes ON department_id = id
UNION ALL
SELECT 'jobs', id, job, NULL, NULL, NULL
FROM jobs ANTI JOIN dimension_deletes ON job_id = id
