WITH
-- @enriched_cohort
SELECT m_trestbps AS trestbps, m_chol AS chol, m_thalch AS thalch, m_oldpeak AS oldpeak FROM means
