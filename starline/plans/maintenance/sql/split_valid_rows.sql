SELECT row_no, batch_id, id, left(name, 255) AS name, hire_datetime, department_id, job_id
FROM staged_hires
WHERE id IS NOT NULL AND hire_datetime IS NOT NULL
  AND length(rtrim(name, ' ')) <= 255
  AND department_id IN (SELECT id FROM departments)
  AND job_id IN (SELECT id FROM jobs)
