WITH
-- @enriched_cohort
SELECT risk_level, count(*) AS total_count, CAST(sum(has_heart_disease) AS BIGINT) AS disease_count,
       CAST(round(CAST(avg(has_heart_disease) * 100.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct
FROM cohort GROUP BY risk_level
ORDER BY CASE risk_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END
