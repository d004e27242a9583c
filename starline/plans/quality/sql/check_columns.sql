SELECT row_no, column_name, batch_id, 'null_value' AS violation,
       CAST(NULL AS INTEGER) AS name_length
FROM (
    SELECT row_no, batch_id,
           unnest(['id', 'name', 'hire_datetime', 'department_id', 'job_id']) AS column_name,
           unnest([id IS NULL, name IS NULL, hire_datetime IS NULL,
                   department_id IS NULL, job_id IS NULL]) AS is_null
    FROM staged_hires
)
WHERE is_null
UNION ALL
SELECT row_no, 'name', batch_id, 'too_long', CAST(length(rtrim(name, ' ')) AS INTEGER)
FROM staged_hires
WHERE length(rtrim(name, ' ')) > 255
