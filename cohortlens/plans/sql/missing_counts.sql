SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL OR sex IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'dataset' AS column_name, count(*) FILTER (WHERE dataset IS NULL OR dataset IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'cp' AS column_name, count(*) FILTER (WHERE cp IS NULL OR cp IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'trestbps' AS column_name, count(*) FILTER (WHERE trestbps IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'chol' AS column_name, count(*) FILTER (WHERE chol IS NULL OR chol IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'fbs' AS column_name, count(*) FILTER (WHERE fbs IS NULL OR fbs IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'restecg' AS column_name, count(*) FILTER (WHERE restecg IS NULL OR restecg IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'thalch' AS column_name, count(*) FILTER (WHERE thalch IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'exang' AS column_name, count(*) FILTER (WHERE exang IS NULL OR exang IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'oldpeak' AS column_name, count(*) FILTER (WHERE oldpeak IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'slope' AS column_name, count(*) FILTER (WHERE slope IS NULL OR slope IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'ca' AS column_name, count(*) FILTER (WHERE ca IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'thal' AS column_name, count(*) FILTER (WHERE thal IS NULL OR thal IN ('', 'NA')) AS missing_count FROM cohort_records
UNION ALL
SELECT 'num' AS column_name, count(*) FILTER (WHERE num IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'exam_ts' AS column_name, count(*) FILTER (WHERE exam_ts IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS missing_count FROM cohort_records
UNION ALL
SELECT 'comment' AS column_name, count(*) FILTER (WHERE comment IS NULL OR comment IN ('', 'NA')) AS missing_count FROM cohort_records
