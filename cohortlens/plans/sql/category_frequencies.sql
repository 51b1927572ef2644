WITH
-- @enriched_cohort
, counts AS (
SELECT 'sex' AS variable, CAST(sex AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY sex
UNION ALL
SELECT 'cp' AS variable, CAST(cp AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY cp
UNION ALL
SELECT 'dataset' AS variable, CAST(dataset AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY dataset
UNION ALL
SELECT 'restecg' AS variable, CAST(restecg AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY restecg
UNION ALL
SELECT 'slope' AS variable, CAST(slope AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY slope
UNION ALL
SELECT 'thal' AS variable, CAST(thal AS VARCHAR) AS category, count(*) AS "count" FROM cohort GROUP BY thal
) SELECT variable, category, "count", CAST(round(CAST("count" * 100.0 / sum("count") OVER (PARTITION BY variable) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS percentage FROM counts
