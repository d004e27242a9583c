SELECT row_no,
       (SELECT coalesce(max(id), 1999) FROM hired_employees)
           + row_number() OVER (ORDER BY row_no) AS new_id
FROM staged_hires
WHERE name IS NOT NULL AND hire_datetime IS NOT NULL
  AND department_id IS NOT NULL AND job_id IS NOT NULL
