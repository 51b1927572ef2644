WITH
-- @enriched_cohort
SELECT id, risk_score FROM cohort
