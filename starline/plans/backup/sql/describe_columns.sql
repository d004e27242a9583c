SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE
           WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'long'
           WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'double'
           WHEN data_type = 'BOOLEAN' THEN 'boolean'
           ELSE 'string'
       END AS backup_type
FROM information_schema.columns
WHERE table_name IN ('departments', 'jobs', 'hired_employees')
