WITH
-- @enriched_cohort
, z AS (SELECT coalesce(age, 0) AS age, coalesce(trestbps, 0) AS trestbps, coalesce(chol, 0) AS chol, coalesce(thalch, 0) AS thalch, coalesce(oldpeak, 0) AS oldpeak, CAST(has_heart_disease AS DOUBLE) AS has_heart_disease FROM cohort)
SELECT 'age' AS variable, CAST(round(CAST(corr(age, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(age, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(age, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(age, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(age, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(age, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
UNION ALL
SELECT 'trestbps' AS variable, CAST(round(CAST(corr(trestbps, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(trestbps, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(trestbps, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(trestbps, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(trestbps, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(trestbps, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
UNION ALL
SELECT 'chol' AS variable, CAST(round(CAST(corr(chol, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(chol, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(chol, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(chol, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(chol, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(chol, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
UNION ALL
SELECT 'thalch' AS variable, CAST(round(CAST(corr(thalch, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(thalch, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(thalch, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(thalch, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(thalch, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(thalch, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
UNION ALL
SELECT 'oldpeak' AS variable, CAST(round(CAST(corr(oldpeak, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(oldpeak, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(oldpeak, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(oldpeak, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(oldpeak, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(oldpeak, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
UNION ALL
SELECT 'has_heart_disease' AS variable, CAST(round(CAST(corr(has_heart_disease, age) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS age, CAST(round(CAST(corr(has_heart_disease, trestbps) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS trestbps, CAST(round(CAST(corr(has_heart_disease, chol) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS chol, CAST(round(CAST(corr(has_heart_disease, thalch) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS thalch, CAST(round(CAST(corr(has_heart_disease, oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS oldpeak, CAST(round(CAST(corr(has_heart_disease, has_heart_disease) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS has_heart_disease FROM z
