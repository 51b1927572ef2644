SELECT 'id' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE id IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'patient_id' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE patient_id IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'age' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE age IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'sex' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE sex IS NULL OR sex = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'dataset' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE dataset IS NULL OR dataset = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'cp' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE cp IS NULL OR cp = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'trestbps' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE trestbps IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'chol' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE chol IS NULL OR chol = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'fbs' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE fbs IS NULL OR fbs = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'restecg' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE restecg IS NULL OR restecg = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'thalch' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE thalch IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'exang' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE exang IS NULL OR exang = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'oldpeak' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE oldpeak IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'slope' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE slope IS NULL OR slope = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'ca' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE ca IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'thal' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE thal IS NULL OR thal = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'num' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE num IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'exam_ts' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE exam_ts IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'loaded_at' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE loaded_at IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
UNION ALL
SELECT 'comment' AS column_name, CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE comment IS NULL OR comment = '') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS missing_pct FROM cohort_records
