SELECT s.row_no, s.id, s.department_id, s.job_id,
       d.id IS NULL AS no_department, j.id IS NULL AS no_job
FROM staged_hires s
LEFT JOIN departments d ON d.id = s.department_id
LEFT JOIN jobs j ON j.id = s.job_id
WHERE d.id IS NULL OR j.id IS NULL
