WITH backed_up AS (
    SELECT id, name,
           CASE WHEN regexp_full_match(
               replace(hire_datetime, 'Z', ''),
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]\d\d:\d\d'
           ) THEN try_cast(replace(hire_datetime, 'Z', '') AS TIMESTAMPTZ) END AS hire_datetime,
           department_id, job_id
    FROM hired_employees_backup
)
SELECT b.id, b.name, b.hire_datetime, b.department_id, d.department, b.job_id
FROM backed_up b
JOIN departments_backup d ON d.id = b.department_id
WHERE d.id NOT IN (SELECT id FROM departments)
  AND d.department NOT IN (SELECT department FROM departments)
  AND b.id NOT IN (SELECT id FROM hired_employees)
  AND b.job_id IN (SELECT id FROM jobs)
  AND b.hire_datetime IS NOT NULL
