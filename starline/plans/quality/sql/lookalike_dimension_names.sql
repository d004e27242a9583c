WITH parents AS (
    SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL
    SELECT 'jobs', id, job FROM jobs
), uses AS (
    SELECT 'departments' AS table_name, department_id AS id, hire_datetime FROM hired_employees
    UNION ALL
    SELECT 'jobs', job_id, hire_datetime FROM hired_employees
), plain AS (
    SELECT table_name, id, name,
           regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g') AS plain_name,
           count(hire_datetime) AS hires
    FROM parents
    LEFT JOIN uses USING (table_name, id)
    GROUP BY ALL
)
SELECT table_name, id, name, plain_name, min(id) OVER alike AS first_id, hires
FROM plain
WINDOW alike AS (PARTITION BY table_name, plain_name)
QUALIFY count(*) OVER alike > 1
