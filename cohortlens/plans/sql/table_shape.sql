WITH cols AS (
  SELECT column_name, CAST(column_index AS INTEGER) AS position,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
  FROM duckdb_columns() WHERE table_name = 'cohort_records'
)
SELECT column_name, position, data_type, (SELECT count(*) FROM cohort_records) AS row_count,
  CAST((SELECT count(*) FROM cols) AS INTEGER) AS column_count
FROM cols
