WITH remaining AS (
    SELECT row_no,
           length(rtrim(name, ' ')) > 255
           OR department_id NOT IN (SELECT id FROM departments)
           OR job_id NOT IN (SELECT id FROM jobs)
           OR id IN (SELECT id FROM hired_employees)
           OR row_number() OVER (PARTITION BY id ORDER BY row_no) > 1 AS violates
    FROM staged_hires
    WHERE id IS NOT NULL AND name IS NOT NULL AND hire_datetime IS NOT NULL
      AND department_id IS NOT NULL AND job_id IS NOT NULL
), batches AS (
    SELECT batch_id, count(*) AS staged,
           count(*) FILTER (violates IS NULL) AS rejected,
           count(*) FILTER (violates) AS violating
    FROM staged_hires
    LEFT JOIN remaining USING (row_no)
    GROUP BY batch_id
)
SELECT batch_id,
       CASE WHEN violating > 0 THEN 'aborted' WHEN rejected = staged THEN 'skipped'
            ELSE 'appended' END AS status,
       staged, rejected, violating,
       CASE WHEN violating > 0 THEN 0 ELSE staged - rejected END AS appended
FROM batches
