SELECT id, count(row_no) AS staged_rows, count(DISTINCT batch_id) AS batches,
       min(row_no) AS first_row_no, count(*) > count(row_no) AS is_stored,
       count(DISTINCT (name, hire_datetime, department_id, job_id)) AS versions
FROM (SELECT * FROM staged_hires UNION ALL BY NAME SELECT * FROM hired_employees)
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
