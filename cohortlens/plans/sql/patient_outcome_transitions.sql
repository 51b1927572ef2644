WITH cohort_records AS (SELECT * FROM main.cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1), pairs AS (
  SELECT patient_id, num, lag(num) OVER w AS before, row_number() OVER w AS n FROM cohort_records WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY exam_ts, id)
)
SELECT patient_id, count(*) AS exams, count(*) FILTER (WHERE num > before) AS rises, count(*) FILTER (WHERE num < before) AS falls,
  count(*) FILTER (WHERE num = before) AS stays, count(*) FILTER (WHERE n > 1 AND (num IS NULL OR before IS NULL)) AS unknown
FROM pairs GROUP BY patient_id HAVING count(*) > 1
