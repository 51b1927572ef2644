WITH
-- @enriched_cohort
, rows AS (
  SELECT region, CAST(year(exam_ts) AS INTEGER) AS exam_year, age_group, sex, patient_id, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num
  FROM cohort LEFT JOIN sites ON lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = site_code
), groups AS (SELECT region, exam_year, age_group, sex FROM rows GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5)
SELECT r.* EXCLUDE (patient_id) FROM rows r WHERE EXISTS (
  SELECT 1 FROM groups g WHERE g.region IS NOT DISTINCT FROM r.region AND g.exam_year = r.exam_year AND g.age_group = r.age_group AND g.sex IS NOT DISTINCT FROM r.sex)
