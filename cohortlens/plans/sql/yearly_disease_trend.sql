WITH
-- @enriched_cohort
SELECT CAST(year(timezone('UTC', exam_ts)) AS INTEGER) AS exam_year, count(*) AS total_count,
       CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
       CAST(round(CAST(avg(has_heart_disease) * 100.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct,
       CAST(round(CAST(avg(risk_score) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_risk_score, CAST(round(CAST(avg(age) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_age
FROM cohort GROUP BY 1
