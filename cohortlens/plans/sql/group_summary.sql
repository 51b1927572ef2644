WITH
-- @enriched_cohort
SELECT has_heart_disease, count(*) AS "count", CAST(round(CAST(avg(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_age, CAST(round(CAST(avg(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_bp,
       CAST(round(CAST(avg(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_cholesterol, CAST(round(CAST(avg(thalch) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_max_hr,
       CAST(round(CAST(avg(oldpeak) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_st_depression,
       CASE WHEN has_heart_disease = 0 THEN 'No Disease' ELSE 'Heart Disease' END AS "group"
FROM cohort GROUP BY has_heart_disease
