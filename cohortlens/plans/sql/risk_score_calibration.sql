WITH
-- @enriched_cohort
SELECT risk_score, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
       CAST(round(CAST(sum(has_heart_disease) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct
FROM cohort GROUP BY risk_score
