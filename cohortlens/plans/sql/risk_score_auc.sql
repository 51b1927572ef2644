WITH
-- @enriched_cohort
, pos AS (SELECT risk_score FROM cohort WHERE has_heart_disease = 1),
neg AS (SELECT risk_score FROM cohort WHERE has_heart_disease = 0),
pc AS (SELECT risk_score, count(*) AS n FROM pos GROUP BY 1),
nc AS (SELECT risk_score, count(*) AS n FROM neg GROUP BY 1),
w AS (SELECT sum(pc.n * nc.n * CASE WHEN pc.risk_score > nc.risk_score THEN 1.0 WHEN pc.risk_score = nc.risk_score THEN 0.5 ELSE 0 END) AS wins
      FROM pc CROSS JOIN nc)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
       THEN CAST(round(CAST((SELECT wins FROM w) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS DECIMAL(38, 9)), 6) AS DOUBLE) END AS auc
