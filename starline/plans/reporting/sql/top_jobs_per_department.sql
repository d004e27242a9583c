WITH counts AS (
    SELECT h.department_id, h.job_id, d.department, j.job, count(*) AS hired
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    JOIN jobs j ON j.id = h.job_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
)
SELECT department_id,
       CAST(row_number() OVER (PARTITION BY department_id ORDER BY hired DESC, job_id) AS INTEGER)
           AS place,
       department, job_id, job, hired,
       hired / sum(hired) OVER (PARTITION BY department_id) AS share
FROM counts
QUALIFY place <= 3
