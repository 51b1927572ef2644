WITH
-- @enriched_cohort
, long AS (
SELECT 'sex' AS variable, sex AS category, has_heart_disease FROM cohort WHERE sex IS NOT NULL
UNION ALL
SELECT 'cp' AS variable, cp AS category, has_heart_disease FROM cohort WHERE cp IS NOT NULL
UNION ALL
SELECT 'restecg' AS variable, restecg AS category, has_heart_disease FROM cohort WHERE restecg IS NOT NULL
UNION ALL
SELECT 'slope' AS variable, slope AS category, has_heart_disease FROM cohort WHERE slope IS NOT NULL
UNION ALL
SELECT 'thal' AS variable, thal AS category, has_heart_disease FROM cohort WHERE thal IS NOT NULL
), counts AS (SELECT variable, category, has_heart_disease, count(*) AS n FROM long GROUP BY ALL),
cats AS (SELECT DISTINCT variable, category FROM counts), outs AS (SELECT DISTINCT variable, has_heart_disease FROM counts)
SELECT c.variable, c.category, o.has_heart_disease, coalesce(n.n, 0) AS "count" FROM cats c JOIN outs o ON c.variable = o.variable
LEFT JOIN counts n ON n.variable = c.variable AND n.category = c.category AND n.has_heart_disease = o.has_heart_disease
