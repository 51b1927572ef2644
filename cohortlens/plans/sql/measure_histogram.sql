WITH
-- @enriched_cohort
, long AS (
SELECT 'age' AS variable, CAST(age AS DOUBLE) AS x FROM cleaned WHERE age IS NOT NULL
UNION ALL
SELECT 'trestbps' AS variable, CAST(trestbps AS DOUBLE) AS x FROM cleaned WHERE trestbps IS NOT NULL
UNION ALL
SELECT 'chol' AS variable, CAST(chol AS DOUBLE) AS x FROM cleaned WHERE chol IS NOT NULL
UNION ALL
SELECT 'thalch' AS variable, CAST(thalch AS DOUBLE) AS x FROM cleaned WHERE thalch IS NOT NULL
UNION ALL
SELECT 'oldpeak' AS variable, CAST(oldpeak AS DOUBLE) AS x FROM cleaned WHERE oldpeak IS NOT NULL
), b AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM long GROUP BY variable),
bins AS (SELECT variable, lo, hi, CAST(i AS INTEGER) AS bin FROM b, range(1, 11) t(i) WHERE hi > lo OR i = 1),
counts AS (
  SELECT l.variable, CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(10, floor((l.x - b.lo) / ((b.hi - b.lo) / 10)) + 1) END AS INTEGER) AS bin,
         count(*) AS n
  FROM long l JOIN b USING (variable) GROUP BY ALL)
SELECT bins.variable, bins.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * ((hi - lo) / 10) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * ((hi - lo) / 10) END AS upper,
  coalesce(n, 0) AS "rows"
FROM bins LEFT JOIN counts USING (variable, bin)
