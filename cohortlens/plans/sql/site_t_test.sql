WITH
-- @enriched_cohort
, src AS (SELECT *, lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site FROM cohort)
, long AS (
SELECT site, 'age' AS variable, CAST(age AS DOUBLE) AS x, has_heart_disease AS y FROM src WHERE age IS NOT NULL
UNION ALL
SELECT site, 'trestbps' AS variable, CAST(trestbps AS DOUBLE) AS x, has_heart_disease AS y FROM src WHERE trestbps IS NOT NULL
UNION ALL
SELECT site, 'chol' AS variable, CAST(chol AS DOUBLE) AS x, has_heart_disease AS y FROM src WHERE chol IS NOT NULL
UNION ALL
SELECT site, 'thalch' AS variable, CAST(thalch AS DOUBLE) AS x, has_heart_disease AS y FROM src WHERE thalch IS NOT NULL
UNION ALL
SELECT site, 'oldpeak' AS variable, CAST(oldpeak AS DOUBLE) AS x, has_heart_disease AS y FROM src WHERE oldpeak IS NOT NULL
), m AS (
  SELECT site, variable,
    count(*) FILTER (WHERE y = 0) AS n0, count(*) FILTER (WHERE y <> 0) AS n1,
    avg(x) FILTER (WHERE y = 0) AS m0, avg(x) FILTER (WHERE y <> 0) AS m1,
    CASE WHEN min(x) FILTER (WHERE y = 0) = max(x) FILTER (WHERE y = 0) THEN 0.0 ELSE var_samp(x) FILTER (WHERE y = 0) END AS v0,
    CASE WHEN min(x) FILTER (WHERE y <> 0) = max(x) FILTER (WHERE y <> 0) THEN 0.0 ELSE var_samp(x) FILTER (WHERE y <> 0) END AS v1
  FROM long GROUP BY site, variable
), s AS (
  SELECT *, n0 + n1 - 2 AS nu, CASE WHEN n0 + n1 - 2 > 0 THEN ((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2) END AS s2 FROM m
), tt AS (
  SELECT *, CASE WHEN n0 > 0 AND n1 > 0 AND nu > 0 AND s2 > 0 THEN (m0 - m1) / sqrt(s2 * (1.0 / n0 + 1.0 / n1)) END AS t FROM s
), pp AS (SELECT *, CASE WHEN t IS NULL THEN NULL WHEN t = 0 THEN 1.0 WHEN t * t > 5000 THEN 0.0 ELSE greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(5000), lambda k: exp(lgamma(nu / 2.0 + k + 0.5) - lgamma(k + 1.5) - lgamma(nu / 2.0) + (k + 0.5) * ln(t * t / (nu + t * t)) + (nu / 2.0) * ln(1 - t * t / (nu + t * t))))))) END AS p FROM tt)
SELECT site, variable, n0 AS n_no_disease, n1 AS n_disease, CAST(round(CAST(m1 - m0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_difference,
  CAST(round(CAST(t AS DECIMAL(38, 9)), 4) AS DOUBLE) AS t_statistic, CAST(round(CAST(p AS DECIMAL(38, 9)), 6) AS DOUBLE) AS p_value, CASE WHEN p < 0.05 THEN 'Yes' ELSE 'No' END AS significant FROM pp
