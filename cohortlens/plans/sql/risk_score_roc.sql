WITH
-- @enriched_cohort
, cuts AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(0, 11)),
conf AS (
  SELECT threshold,
    CAST(count(*) FILTER (WHERE risk_score >= threshold AND has_heart_disease = 1) AS BIGINT) AS true_pos,
    CAST(count(*) FILTER (WHERE risk_score >= threshold AND has_heart_disease = 0) AS BIGINT) AS false_pos,
    CAST(count(*) FILTER (WHERE NOT (risk_score >= threshold) AND has_heart_disease = 1) AS BIGINT) AS false_neg,
    CAST(count(*) FILTER (WHERE NOT (risk_score >= threshold) AND has_heart_disease = 0) AS BIGINT) AS true_neg
  FROM cuts CROSS JOIN cohort GROUP BY threshold)
SELECT threshold, true_pos, false_pos, false_neg, true_neg,
  CASE WHEN true_pos + false_neg > 0 THEN CAST(round(CAST(true_pos / (true_pos + false_neg) AS DECIMAL(38, 9)), 4) AS DOUBLE) END AS sensitivity,
  CASE WHEN true_neg + false_pos > 0 THEN CAST(round(CAST(true_neg / (true_neg + false_pos) AS DECIMAL(38, 9)), 4) AS DOUBLE) END AS specificity
FROM conf ORDER BY threshold
