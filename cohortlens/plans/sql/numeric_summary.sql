SELECT 'id' AS column_name, count(id) AS non_null, avg(CAST(id AS DOUBLE)) AS mean, stddev_samp(CAST(id AS DOUBLE)) AS stddev, CAST(min(id) AS DOUBLE) AS "min", CAST(max(id) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'patient_id' AS column_name, count(patient_id) AS non_null, avg(CAST(patient_id AS DOUBLE)) AS mean, stddev_samp(CAST(patient_id AS DOUBLE)) AS stddev, CAST(min(patient_id) AS DOUBLE) AS "min", CAST(max(patient_id) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'age' AS column_name, count(age) AS non_null, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS stddev, CAST(min(age) AS DOUBLE) AS "min", CAST(max(age) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'trestbps' AS column_name, count(trestbps) AS non_null, avg(CAST(trestbps AS DOUBLE)) AS mean, stddev_samp(CAST(trestbps AS DOUBLE)) AS stddev, CAST(min(trestbps) AS DOUBLE) AS "min", CAST(max(trestbps) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'thalch' AS column_name, count(thalch) AS non_null, avg(CAST(thalch AS DOUBLE)) AS mean, stddev_samp(CAST(thalch AS DOUBLE)) AS stddev, CAST(min(thalch) AS DOUBLE) AS "min", CAST(max(thalch) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'oldpeak' AS column_name, count(oldpeak) AS non_null, avg(CAST(oldpeak AS DOUBLE)) AS mean, stddev_samp(CAST(oldpeak AS DOUBLE)) AS stddev, CAST(min(oldpeak) AS DOUBLE) AS "min", CAST(max(oldpeak) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'ca' AS column_name, count(ca) AS non_null, avg(CAST(ca AS DOUBLE)) AS mean, stddev_samp(CAST(ca AS DOUBLE)) AS stddev, CAST(min(ca) AS DOUBLE) AS "min", CAST(max(ca) AS DOUBLE) AS "max" FROM cohort_records
UNION ALL
SELECT 'num' AS column_name, count(num) AS non_null, avg(CAST(num AS DOUBLE)) AS mean, stddev_samp(CAST(num AS DOUBLE)) AS stddev, CAST(min(num) AS DOUBLE) AS "min", CAST(max(num) AS DOUBLE) AS "max" FROM cohort_records
