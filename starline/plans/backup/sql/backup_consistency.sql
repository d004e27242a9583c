SELECT id, department_id, job_id,
       department_id NOT IN (SELECT id FROM departments_backup) AS no_department,
       job_id NOT IN (SELECT id FROM jobs_backup) AS no_job
FROM hired_employees_backup
WHERE department_id NOT IN (SELECT id FROM departments_backup)
   OR job_id NOT IN (SELECT id FROM jobs_backup)
