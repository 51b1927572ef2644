WITH
-- @enriched_cohort
, tagged AS (
  SELECT s.region, s.site_code, has_heart_disease, risk_score
  FROM cohort c LEFT JOIN sites s ON lower(regexp_replace(c.dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = s.site_code)
SELECT region, count(DISTINCT site_code) AS sites, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
  CAST(round(CAST(sum(has_heart_disease) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct, CAST(round(CAST(avg(risk_score) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_risk_score
FROM tagged GROUP BY region
