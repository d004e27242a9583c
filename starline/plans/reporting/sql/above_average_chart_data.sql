WITH counts AS (
    SELECT d.id, d.department, count(*) AS hired
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    WHERE year(h.hire_datetime) = 2021
    GROUP BY ALL
), means AS (
    SELECT department, hired,
           sum(hired) OVER () AS total,
           count(*) OVER () AS members,
           100 * total // members AS whole_cents,
           2 * (100 * total - whole_cents * members) AS twice_the_rest,
           whole_cents + CASE
               WHEN twice_the_rest > members THEN 1
               WHEN twice_the_rest = members THEN whole_cents & 1
               ELSE 0
           END AS cents
    FROM counts
)
SELECT department, hired, total / members AS avg_hires,
       printf('Avg Hires: %d.%02d', CAST(cents // 100 AS BIGINT), CAST(cents % 100 AS BIGINT))
           AS label
FROM means
WHERE hired * members > total
ORDER BY hired DESC, department
