WITH cohort_records AS (SELECT * FROM main.cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1),
-- @enriched_cohort
, exams AS (
  SELECT patient_id, exam_ts, num > 0 AS diseased, risk_level, row_number() OVER (PARTITION BY patient_id ORDER BY exam_ts, id) AS n
  FROM cohort WHERE patient_id IS NOT NULL AND num IS NOT NULL
), patients AS (
  SELECT f.risk_level, coalesce(bool_or(e.diseased), false) AS event,
    CAST(floor((epoch_us(coalesce(min(e.exam_ts) FILTER (WHERE e.diseased), max(e.exam_ts))) - epoch_us(min(f.exam_ts))) / 86400000000) AS INTEGER) AS days
  FROM exams f JOIN exams e USING (patient_id) WHERE f.n = 1 AND NOT f.diseased GROUP BY patient_id, f.risk_level
), steps AS (
  SELECT d.risk_level, d.days AS day,
    (SELECT count(*) FROM patients p WHERE p.risk_level = d.risk_level AND p.days >= d.days) AS at_risk, count(*) AS events
  FROM patients d WHERE d.event GROUP BY d.risk_level, d.days
)
SELECT risk_level, day, at_risk, events,
  (SELECT product(1 - p.events / p.at_risk) FROM steps p WHERE p.risk_level = s.risk_level AND p.day <= s.day) AS disease_free
FROM steps s
