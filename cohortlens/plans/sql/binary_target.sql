SELECT id, num, CAST(CASE WHEN num > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_heart_disease FROM cohort_records
