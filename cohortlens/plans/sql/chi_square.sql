WITH
-- @enriched_cohort
, src AS (SELECT * FROM cohort)
, long AS (
SELECT 'sex' AS variable, sex AS category, has_heart_disease AS y FROM src WHERE sex IS NOT NULL
UNION ALL
SELECT 'cp' AS variable, cp AS category, has_heart_disease AS y FROM src WHERE cp IS NOT NULL
UNION ALL
SELECT 'restecg' AS variable, restecg AS category, has_heart_disease AS y FROM src WHERE restecg IS NOT NULL
UNION ALL
SELECT 'slope' AS variable, slope AS category, has_heart_disease AS y FROM src WHERE slope IS NOT NULL
UNION ALL
SELECT 'thal' AS variable, thal AS category, has_heart_disease AS y FROM src WHERE thal IS NOT NULL
), counts AS (SELECT variable, category, y, count(*) AS n FROM long GROUP BY ALL),
cats AS (SELECT DISTINCT variable, category FROM counts),
outs AS (SELECT DISTINCT variable, y FROM counts),
cells AS (
  SELECT c.*, o.y, coalesce(k.n, 0) AS o FROM cats c JOIN outs o ON c.variable = o.variable 
  LEFT JOIN counts k ON k.variable = c.variable AND k.category = c.category AND k.y = o.y 
), e AS (
  SELECT *, CAST(sum(o) OVER (PARTITION BY variable, category) AS DOUBLE) * sum(o) OVER (PARTITION BY variable, y)
            / sum(o) OVER (PARTITION BY variable) AS ex FROM cells
), agg AS (
  SELECT variable, CAST(sum(o) AS BIGINT) AS n, count(DISTINCT category) AS r, count(DISTINCT y) AS c,
         sum((o - ex) * (o - ex) / ex) AS plain, sum(greatest(abs(o - ex) - 0.5, 0) ** 2 / ex) AS yates
  FROM e GROUP BY variable
), st AS (
  SELECT *, (r - 1) * (c - 1) AS dof,
         CASE WHEN (r - 1) * (c - 1) = 0 THEN 0.0 WHEN (r - 1) * (c - 1) = 1 THEN yates ELSE plain END AS chi2 FROM agg
), pp AS (
  SELECT *, CASE WHEN dof = 0 OR chi2 <= 0 THEN 1.0 WHEN chi2 > 5000 THEN 0.0 ELSE greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(5000), lambda k: exp((dof / 2.0 + k) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + k + 1)))))) END AS p, CASE WHEN least(r, c) - 1 <= 0 THEN 0.0 ELSE sqrt(chi2 / (n * (least(r, c) - 1))) END AS v FROM st
)
SELECT variable, 'Chi-Square' AS test_type, CAST(round(CAST(chi2 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chi2_statistic, CAST(dof AS BIGINT) AS degrees_of_freedom, CAST(round(CAST(p AS DECIMAL(38, 9)), 6) AS DOUBLE) AS p_value,
  CAST(round(CAST(v AS DECIMAL(38, 9)), 4) AS DOUBLE) AS cramers_v, CASE WHEN v >= 0.5 THEN 'Large' WHEN v >= 0.3 THEN 'Medium' WHEN v >= 0.1 THEN 'Small' ELSE 'Negligible' END AS effect_size, CASE WHEN p < 0.05 THEN 'Yes' ELSE 'No' END AS significant FROM pp
