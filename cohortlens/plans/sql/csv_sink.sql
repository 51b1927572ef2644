WITH
-- @enriched_cohort
SELECT age_group, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
       CAST(round(CAST(avg(has_heart_disease) * 100.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct,
       CAST(round(CAST(avg(risk_score) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_risk_score
FROM cohort GROUP BY age_group ORDER BY age_group
