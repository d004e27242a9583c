WITH backed_up AS (
    SELECT id, name,
           CASE WHEN regexp_full_match(
               replace(hire_datetime, 'Z', ''),
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]\d\d:\d\d'
           ) THEN try_cast(replace(hire_datetime, 'Z', '') AS TIMESTAMPTZ) END AS hire_datetime,
           department_id, job_id
    FROM hired_employees_backup
), places AS (
    SELECT id, department_id, CAST(quarter(hire_datetime) AS INTEGER) AS hire_quarter,
           bool_or(side = 'then') AS was_here, bool_or(side = 'now') AS is_here,
           id IN (SELECT id FROM backed_up) AS existed,
           id IN (SELECT id FROM hired_employees) AS still_exists
    FROM (SELECT 'then' AS side, * FROM backed_up UNION ALL SELECT 'now', * FROM hired_employees)
    WHERE year(hire_datetime) = 2021
    GROUP BY id, department_id, hire_quarter
)
SELECT department_id, hire_quarter,
       count(*) FILTER (was_here) AS hires_then,
       count(*) FILTER (is_here) AS hires_now,
       count(*) FILTER (NOT existed) AS added,
       count(*) FILTER (NOT still_exists) AS removed,
       count(*) FILTER (existed AND NOT was_here) AS moved_in,
       count(*) FILTER (still_exists AND NOT is_here) AS moved_out
FROM places
GROUP BY ALL
