WITH winners AS (
    SELECT id, left(name, 255) AS name, hire_datetime, department_id, job_id, row_no
    FROM staged_hires
    WHERE id IS NOT NULL AND hire_datetime IS NOT NULL
      AND length(rtrim(name, ' ')) <= 255
      AND department_id IN (SELECT id FROM departments)
      AND job_id IN (SELECT id FROM jobs)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
)
SELECT w.id, w.name, w.hire_datetime, w.department_id, w.job_id,
       CASE
           WHEN h.id IS NULL THEN 'inserted'
           WHEN (w.name, w.hire_datetime, w.department_id, w.job_id)
              = (h.name, h.hire_datetime, h.department_id, h.job_id) THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM winners w
LEFT JOIN hired_employees h ON h.id = w.id
UNION ALL
SELECT *, 'kept' FROM hired_employees ANTI JOIN winners USING (id)
