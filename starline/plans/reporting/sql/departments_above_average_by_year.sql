WITH RECURSIVE leaders AS (
    SELECT CAST(year(h.hire_datetime) AS INTEGER) AS hire_year, d.id, d.department,
           count(*) AS hired, avg(count(*)) OVER (PARTITION BY hire_year) AS avg_hires
    FROM hired_employees h
    JOIN departments d ON d.id = h.department_id
    GROUP BY hire_year, d.id, d.department
    QUALIFY hired > avg_hires
), streaks AS (
    SELECT id, hire_year, 1 AS streak FROM leaders
    UNION ALL
    SELECT l.id, l.hire_year, s.streak + 1
    FROM streaks s
    JOIN leaders l ON l.id = s.id AND l.hire_year = s.hire_year + 1
)
SELECT l.*, max(s.streak) AS streak
FROM leaders l
JOIN streaks s USING (id, hire_year)
GROUP BY ALL
