WITH counts AS (
    SELECT h.department_id, h.job_id, d.department, j.job, count(*) AS hired
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    JOIN jobs j ON j.id = h.job_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
)
SELECT *, avg(hired) OVER (PARTITION BY department_id) AS avg_hires
FROM counts
QUALIFY hired > avg_hires
