SELECT id + 1 AS gap_start, following_id - 1 AS gap_end, following_id - id - 1 AS missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS following_id FROM hired_employees)
WHERE following_id - 1 > id
