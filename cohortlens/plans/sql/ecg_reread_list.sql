WITH cohort_records AS (SELECT * FROM main.cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1), readings AS (
  SELECT record_id, lower(regexp_replace(reader_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS reader, lower(regexp_replace(restecg, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS class, read_at, reading_id FROM exam_readings
), counted AS (
  SELECT record_id, reader, class FROM readings WHERE reader IS NOT NULL AND class <> ''
  QUALIFY row_number() OVER (PARTITION BY record_id, reader ORDER BY read_at DESC, reading_id DESC) = 1
), votes AS (
  SELECT record_id, class, count(*) AS n, sum(count(*)) OVER (PARTITION BY record_id) AS readers FROM counted GROUP BY record_id, class
), filed AS (SELECT id, nullif(lower(regexp_replace(restecg, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS filed_class FROM cohort_records)
SELECT id, filed_class, class AS readers_class, CAST(readers AS INTEGER) AS readers, CAST(n AS INTEGER) AS agreeing_readers
FROM filed JOIN votes ON id = record_id WHERE readers > 1 AND 2 * n > readers AND filed_class IS DISTINCT FROM class
