WITH cells AS (
    SELECT 'departments' AS table_name, unnest(['id', 'department']) AS column_name,
           unnest([id::VARCHAR, department]) AS cell
    FROM departments
    UNION ALL
    SELECT 'jobs', unnest(['id', 'job']), unnest([id::VARCHAR, job]) FROM jobs
    UNION ALL
    SELECT 'hired_employees', unnest(['id', 'name', 'hire_datetime', 'department_id', 'job_id']),
           unnest([id::VARCHAR, name, hire_datetime::VARCHAR,
                   department_id::VARCHAR, job_id::VARCHAR])
    FROM hired_employees
), rules AS (
    SELECT table_name, column_name, unnest(['not_null'] || further_rules) AS rule
    FROM (VALUES
        ('departments', 'id', ['unique']),
        ('departments', 'department', ['unique', 'max_length']),
        ('jobs', 'id', ['unique']),
        ('jobs', 'job', ['unique', 'max_length']),
        ('hired_employees', 'id', ['unique']),
        ('hired_employees', 'name', ['max_length']),
        ('hired_employees', 'hire_datetime', []),
        ('hired_employees', 'department_id', ['foreign_key']),
        ('hired_employees', 'job_id', ['foreign_key'])
    ) declared (table_name, column_name, further_rules)
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies,
           CASE column_name
               WHEN 'department_id' THEN cell IN (SELECT id::VARCHAR FROM departments)
               WHEN 'job_id' THEN cell IN (SELECT id::VARCHAR FROM jobs)
           END AS has_parent
    FROM cells
)
SELECT table_name, column_name, rule,
       count(copies) FILTER (CASE rule
           WHEN 'not_null' THEN cell IS NULL
           WHEN 'max_length' THEN length(rtrim(cell, ' ')) > 255
           WHEN 'unique' THEN copies > 1
           WHEN 'foreign_key' THEN cell IS NOT NULL AND has_parent IS NOT TRUE
       END) AS violating_rows
FROM rules
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
