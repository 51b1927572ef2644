SELECT id, num, CASE WHEN num = 0 THEN 'None' WHEN num = 1 THEN 'Mild' WHEN num = 2 THEN 'Moderate' ELSE 'Severe' END AS severity
FROM cohort_records
