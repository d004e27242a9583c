WITH quarters AS (
    SELECT d.department, j.job,
           count(*) FILTER (quarter(h.hire_datetime) = 1) AS q1,
           count(*) FILTER (quarter(h.hire_datetime) = 2) AS q2,
           count(*) FILTER (quarter(h.hire_datetime) = 3) AS q3,
           count(*) FILTER (quarter(h.hire_datetime) = 4) AS q4
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    JOIN jobs j ON j.id = h.job_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
), counts AS (
    SELECT d.id, d.department, count(*) AS hired
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
)
SELECT 'hires_by_quarter' AS report,
       row_number() OVER (ORDER BY department, job) AS line_no,
       CAST(to_json(quarters) AS VARCHAR) AS json_text
FROM quarters
UNION ALL
SELECT 'departments_above_average',
       row_number() OVER (ORDER BY hired DESC, id),
       CAST(to_json(counts) AS VARCHAR)
FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
