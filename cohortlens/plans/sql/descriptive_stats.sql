WITH
-- @enriched_cohort
SELECT 'age' AS variable, CAST(round(CAST(avg(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean, CAST(round(CAST(stddev_samp(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_dev, CAST(round(CAST(var_samp(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS variance, CAST(round(CAST(min(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "min", CAST(round(CAST(max(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "max" FROM cohort
UNION ALL
SELECT 'trestbps' AS variable, CAST(round(CAST(avg(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean, CAST(round(CAST(stddev_samp(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_dev, CAST(round(CAST(var_samp(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS variance, CAST(round(CAST(min(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "min", CAST(round(CAST(max(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "max" FROM cohort
UNION ALL
SELECT 'chol' AS variable, CAST(round(CAST(avg(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean, CAST(round(CAST(stddev_samp(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_dev, CAST(round(CAST(var_samp(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS variance, CAST(round(CAST(min(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "min", CAST(round(CAST(max(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "max" FROM cohort
UNION ALL
SELECT 'thalch' AS variable, CAST(round(CAST(avg(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean, CAST(round(CAST(stddev_samp(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_dev, CAST(round(CAST(var_samp(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS variance, CAST(round(CAST(min(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "min", CAST(round(CAST(max(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "max" FROM cohort
UNION ALL
SELECT 'oldpeak' AS variable, CAST(round(CAST(avg(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean, CAST(round(CAST(stddev_samp(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_dev, CAST(round(CAST(var_samp(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS variance, CAST(round(CAST(min(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "min", CAST(round(CAST(max(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS "max" FROM cohort
