WITH winners AS (
    SELECT id, left(name, 255) AS name, hire_datetime, department_id, job_id, row_no
    FROM staged_hires
    WHERE id IS NOT NULL AND hire_datetime IS NOT NULL
      AND length(rtrim(name, ' ')) <= 255
      AND department_id IN (SELECT id FROM departments)
      AND job_id IN (SELECT id FROM jobs)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
)
SELECT id, name, hire_datetime, department_id, job_id, row_no AS source_row_no FROM winners
UNION ALL
SELECT *, NULL FROM hired_employees ANTI JOIN winners USING (id)
