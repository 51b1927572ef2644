WITH latest AS (
  SELECT * FROM cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), s AS (SELECT *, lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site FROM latest WHERE patient_id IS NOT NULL)
SELECT patient_id, count(*) AS exams, count(DISTINCT site) AS sites, min(exam_ts) AS first_exam_ts, max(exam_ts) AS last_exam_ts,
  arg_max_null(id, (exam_ts, id)) AS last_record_id, arg_max_null(num, (exam_ts, id)) AS last_num,
  coalesce(bool_or(num > 0), false) AS ever_disease
FROM s GROUP BY patient_id
