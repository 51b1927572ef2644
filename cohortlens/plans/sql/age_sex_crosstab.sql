WITH
-- @enriched_cohort
SELECT age_group, sex, count(*) AS "count", CAST(round(CAST(avg(has_heart_disease) * 100.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct
FROM cohort GROUP BY age_group, sex ORDER BY age_group, sex NULLS FIRST
