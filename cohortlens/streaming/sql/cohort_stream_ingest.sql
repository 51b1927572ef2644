SELECT DISTINCT * FROM cohort_records
