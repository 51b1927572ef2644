WITH
-- @enriched_cohort
SELECT severity, count(*) AS "count", CAST(round(CAST(avg(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_age, CAST(round(CAST(avg(trestbps) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_bp,
       CAST(round(CAST(avg(chol) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_cholesterol
FROM cohort GROUP BY severity
