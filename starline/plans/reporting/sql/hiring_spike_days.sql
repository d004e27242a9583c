WITH daily AS (
    SELECT department_id, CAST(hire_datetime AS DATE) AS hire_date, count(*) AS hires
    FROM hired_employees
    GROUP BY ALL
)
SELECT today.department_id, today.hire_date, today.hires,
       coalesce(sum(earlier.hires), 0) / 8 AS baseline
FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS days FROM daily) today
LEFT JOIN daily earlier
    ON earlier.department_id = today.department_id
    AND earlier.hire_date = today.hire_date - today.days
GROUP BY ALL
HAVING today.hires >= 3 AND today.hires > 5 * baseline
