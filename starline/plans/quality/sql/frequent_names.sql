SELECT name, count(*) AS estimated_hires
FROM hired_employees
GROUP BY name
HAVING count(*) >= (SELECT greatest(count(*) / 10000, 4) FROM hired_employees)
