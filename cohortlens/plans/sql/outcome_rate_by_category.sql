WITH
-- @enriched_cohort
, pairs AS (
SELECT 'sex' AS variable, CAST(sex AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'cp' AS variable, CAST(cp AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'dataset' AS variable, CAST(dataset AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'restecg' AS variable, CAST(restecg AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'slope' AS variable, CAST(slope AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'thal' AS variable, CAST(thal AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'fbs' AS variable, CAST(fbs AS VARCHAR) AS category, has_heart_disease FROM cohort
UNION ALL
SELECT 'exang' AS variable, CAST(exang AS VARCHAR) AS category, has_heart_disease FROM cohort
) SELECT variable, category, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count, CAST(round(CAST(avg(has_heart_disease) * 100.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct FROM pairs GROUP BY variable, category
