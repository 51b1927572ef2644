WITH readings AS (
  SELECT record_id, lower(regexp_replace(reader_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS reader, lower(regexp_replace(restecg, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS class, read_at, reading_id FROM exam_readings
), counted AS (
  SELECT record_id, reader, class FROM readings WHERE reader IS NOT NULL AND class <> ''
  QUALIFY row_number() OVER (PARTITION BY record_id, reader ORDER BY read_at DESC, reading_id DESC) = 1
), pairs AS (
  SELECT a.reader AS reader_a, b.reader AS reader_b, a.class AS class_a, b.class AS class_b
  FROM counted a JOIN counted b ON a.record_id = b.record_id AND a.reader < b.reader
), totals AS (
  SELECT reader_a, reader_b, count(*) AS n, count(*) FILTER (WHERE class_a = class_b) AS agreed FROM pairs GROUP BY ALL
), chance AS (
  SELECT a.reader_a, a.reader_b, sum(a.n * b.n) AS products
  FROM (SELECT reader_a, reader_b, class_a AS class, count(*) AS n FROM pairs GROUP BY ALL) a
  JOIN (SELECT reader_a, reader_b, class_b AS class, count(*) AS n FROM pairs GROUP BY ALL) b USING (reader_a, reader_b, class) GROUP BY ALL
), shares AS (
  SELECT reader_a, reader_b, n, agreed, agreed / n AS o, coalesce(products, 0) / (n * n) AS e FROM totals LEFT JOIN chance USING (reader_a, reader_b)
)
SELECT reader_a, reader_b, n AS shared_records, agreed AS agreed_records,
  CASE WHEN e < 1 THEN CAST(round(CAST((o - e) / (1 - e) AS DECIMAL(38, 9)), 6) AS DOUBLE) END AS kappa FROM shares
