WITH counts AS (
    SELECT d.id, d.department, count(*) AS hired
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
)
SELECT * FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
ORDER BY hired DESC, id
