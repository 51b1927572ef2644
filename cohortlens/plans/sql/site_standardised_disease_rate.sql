WITH
-- @enriched_cohort
, rows AS (
  SELECT lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site, has_heart_disease AS y, avg(has_heart_disease) OVER (PARTITION BY age_group, sex) AS rate, avg(has_heart_disease) OVER () AS overall FROM cohort
)
SELECT site, count(*) AS total_count, CAST(sum(y) AS BIGINT) AS disease_count, sum(rate) AS expected_count,
  CASE WHEN sum(rate) > 0 THEN sum(y) / sum(rate) END AS disease_ratio, CASE WHEN sum(rate) > 0 THEN 100 * sum(y) / sum(rate) * any_value(overall) END AS standardised_rate_pct
FROM rows GROUP BY site
