WITH months AS (
    SELECT id AS department_id, make_date(2021, unnest(range(1, 13)), 1) AS month_start
    FROM departments
), ages AS (
    SELECT m.*, date_diff('month', CAST(h.hire_datetime AS DATE), m.month_start) AS age
    FROM months m
    LEFT JOIN hired_employees h USING (department_id)
)
SELECT department_id, month_start,
       count(*) FILTER (age = 0) AS hires,
       count(*) FILTER (age >= 0 AND age < month(month_start)) AS year_to_date,
       count(*) FILTER (age BETWEEN 0 AND 2) / 3 AS mean_3_months,
       count(*) FILTER (age = 12) AS hires_year_before,
       (hires - hires_year_before) / nullif(hires_year_before, 0) AS growth
FROM ages
GROUP BY department_id, month_start
