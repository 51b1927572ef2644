WITH d AS (
  SELECT lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site, epoch_us(loaded_at) - epoch_us(exam_ts) AS delay FROM cohort_records
)
SELECT site, count(*) AS "rows", count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_rows,
  CAST(round(CAST(count(*) FILTER (WHERE delay > 7 * 86400000000) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS late_pct,
  CAST(round(CAST(max(delay) / 86400000000.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS max_delay_days
FROM d GROUP BY site
