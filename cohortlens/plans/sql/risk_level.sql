WITH
-- @enriched_cohort
SELECT id, risk_score, risk_level FROM cohort
