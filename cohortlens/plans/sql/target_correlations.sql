WITH
-- @enriched_cohort
, z AS (SELECT coalesce(age, 0) AS age, coalesce(trestbps, 0) AS trestbps, coalesce(chol, 0) AS chol, coalesce(thalch, 0) AS thalch, coalesce(oldpeak, 0) AS oldpeak, CAST(has_heart_disease AS DOUBLE) AS y FROM cohort), r AS (
SELECT 'age' AS variable, corr(age, y) AS r FROM z
UNION ALL
SELECT 'trestbps' AS variable, corr(trestbps, y) AS r FROM z
UNION ALL
SELECT 'chol' AS variable, corr(chol, y) AS r FROM z
UNION ALL
SELECT 'thalch' AS variable, corr(thalch, y) AS r FROM z
UNION ALL
SELECT 'oldpeak' AS variable, corr(oldpeak, y) AS r FROM z
) SELECT variable, CAST(round(CAST(r AS DECIMAL(38, 9)), 4) AS DOUBLE) AS correlation, CAST(round(CAST(abs(r) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS abs_correlation,
CASE WHEN abs(r) >= 0.5 THEN 'Strong' WHEN abs(r) >= 0.3 THEN 'Moderate' WHEN abs(r) >= 0.1 THEN 'Weak' ELSE 'Very Weak' END AS strength,
CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction FROM r
