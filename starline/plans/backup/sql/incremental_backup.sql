WITH backed_up AS (
    SELECT id, name,
           CASE WHEN regexp_full_match(
               replace(hire_datetime, 'Z', ''),
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]\d\d:\d\d'
           ) THEN try_cast(replace(hire_datetime, 'Z', '') AS TIMESTAMPTZ) END AS hire_datetime,
           department_id, job_id
    FROM hired_employees_backup
)
SELECT coalesce(h.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'inserted' WHEN h.id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       h.name, h.hire_datetime, h.department_id, h.job_id,
       CASE WHEN h.id = b.id THEN concat_ws(
           ',',
           CASE WHEN h.name <> b.name THEN 'name' END,
           CASE WHEN h.hire_datetime IS DISTINCT FROM b.hire_datetime THEN 'hire_datetime' END,
           CASE WHEN h.department_id <> b.department_id THEN 'department_id' END,
           CASE WHEN h.job_id <> b.job_id THEN 'job_id' END
       ) END AS changed_columns
FROM hired_employees h
FULL JOIN backed_up b ON b.id = h.id
WHERE changed_columns IS DISTINCT FROM ''
