WITH
-- @enriched_cohort
, per_site AS (
  SELECT lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
         avg(risk_score) AS r, avg(age) AS a, avg(trestbps) AS b, avg(chol) AS c
  FROM cohort GROUP BY 1)
SELECT p.site, s.site_name, s.region, total_count, disease_count,
  CAST(round(CAST(disease_count * 100.0 / total_count AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct, CAST(round(CAST(r AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_risk_score,
  CAST(round(CAST(a AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_age, CAST(round(CAST(b AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_bp, CAST(round(CAST(c AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_cholesterol
FROM per_site p LEFT JOIN sites s ON p.site = s.site_code
