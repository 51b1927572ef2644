SELECT lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site, CAST(timezone('UTC', exam_ts) AS DATE) AS exam_date,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_ts) <= 7 * 86400000000) AS on_time_rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_ts) > 7 * 86400000000) AS late_rows
FROM cohort_records GROUP BY 1, 2
