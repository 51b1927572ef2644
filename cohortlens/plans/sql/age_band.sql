SELECT id, age, CASE WHEN age < 40 THEN 'Under 40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
                     WHEN age < 70 THEN '60-69' ELSE '70+' END AS age_group
FROM cohort_records
