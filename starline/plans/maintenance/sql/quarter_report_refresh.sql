WITH winners AS (
    SELECT id, left(name, 255) AS name, hire_datetime, department_id, job_id, row_no
    FROM staged_hires
    WHERE id IS NOT NULL AND hire_datetime IS NOT NULL
      AND length(rtrim(name, ' ')) <= 255
      AND department_id IN (SELECT id FROM departments)
      AND job_id IN (SELECT id FROM jobs)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
), versions AS (
    SELECT 'before' AS moment, hire_datetime, department_id, job_id FROM hired_employees
    UNION ALL
    SELECT 'after', hire_datetime, department_id, job_id FROM winners
    UNION ALL
    SELECT 'after', hire_datetime, department_id, job_id
    FROM hired_employees ANTI JOIN winners USING (id)
), reports AS (
    SELECT h.moment, d.department, j.job,
           count(*) FILTER (quarter(h.hire_datetime) = 1) AS q1,
           count(*) FILTER (quarter(h.hire_datetime) = 2) AS q2,
           count(*) FILTER (quarter(h.hire_datetime) = 3) AS q3,
           count(*) FILTER (quarter(h.hire_datetime) = 4) AS q4
    FROM versions h
    JOIN departments d ON d.id = h.department_id
    JOIN jobs j ON j.id = h.job_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
)
SELECT department, job, q1, q2, q3, q4, NOT bool_or(moment = 'before') AS changed
FROM reports
GROUP BY department, job, q1, q2, q3, q4
HAVING bool_or(moment = 'after')
