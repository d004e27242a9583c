WITH backed_up AS (
    SELECT id, name,
           CASE WHEN regexp_full_match(
               replace(hire_datetime, 'Z', ''),
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]\d\d:\d\d'
           ) THEN try_cast(replace(hire_datetime, 'Z', '') AS TIMESTAMPTZ) END AS hire_datetime,
           department_id, job_id
    FROM hired_employees_backup
), records AS (
    SELECT 'hired_employees' AS table_name, * FROM backed_up
    UNION ALL
    SELECT 'departments', id, department, NULL, NULL, NULL FROM departments_backup
    UNION ALL
    SELECT 'jobs', id, job, NULL, NULL, NULL FROM jobs_backup
), incoming AS (
    SELECT * REPLACE (
        CASE WHEN length(rtrim(name, ' ')) > 255 THEN name ELSE left(name, 255) END AS name
    )
    FROM records
), stored AS (
    SELECT 'hired_employees' AS table_name, * FROM hired_employees
    UNION ALL
    SELECT 'departments', id, department, NULL, NULL, NULL FROM departments
    UNION ALL
    SELECT 'jobs', id, job, NULL, NULL, NULL FROM jobs
), merged AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT * FROM stored ANTI JOIN incoming USING (table_name, id)
), own_conflicts AS (
    SELECT table_name, id, 'too_long' AS violation, CAST(NULL AS BIGINT) AS other_id
    FROM incoming WHERE length(name) > 255
    UNION ALL
    SELECT 'hired_employees', id, 'bad_timestamp', NULL FROM backed_up WHERE hire_datetime IS NULL
    UNION ALL
    SELECT i.table_name, i.id, 'repeated_name', min(m.id)
    FROM incoming i
    JOIN merged m ON m.table_name = i.table_name AND m.name = i.name AND m.id <> i.id
    WHERE i.table_name <> 'hired_employees'
    GROUP BY i.table_name, i.id
), parents AS (
    SELECT table_name, id FROM stored
    UNION
    SELECT table_name, id FROM incoming ANTI JOIN own_conflicts USING (table_name)
), conflicts AS (
    SELECT * FROM own_conflicts
    UNION ALL
    SELECT 'hired_employees', id, 'unknown_department', department_id FROM backed_up
    WHERE department_id NOT IN (SELECT id FROM parents WHERE table_name = 'departments')
    UNION ALL
    SELECT 'hired_employees', id, 'unknown_job', job_id FROM backed_up
    WHERE job_id NOT IN (SELECT id FROM parents WHERE table_name = 'jobs')
), applied AS (
    SELECT * FROM incoming ANTI JOIN conflicts USING (table_name)
)
SELECT *, true AS restored FROM applied
UNION ALL
SELECT *, false FROM stored ANTI JOIN applied USING (table_name, id)
