WITH s AS (
  SELECT CASE WHEN age < 40 THEN 'Under 40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' ELSE '70+' END AS age_group,
    CASE WHEN num > 0 THEN 1 ELSE 0 END AS y,
    (CASE WHEN age >= 55 THEN 1 ELSE 0 END) + (CASE WHEN trim(sex, ' ') = 'Male' THEN 1 ELSE 0 END)
    + (CASE WHEN trim(cp, ' ') = 'asymptomatic' THEN 2 ELSE 0 END) + (CASE WHEN CASE WHEN trestbps <> 0 THEN CAST(trestbps AS DOUBLE) END >= 140 THEN 1 ELSE 0 END)
    + (CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END) <> 0 THEN CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END END) >= 240 THEN 1 ELSE 0 END) + (CASE WHEN CASE WHEN upper(fbs) = 'TRUE' THEN TRUE WHEN upper(fbs) = 'FALSE' THEN FALSE END THEN 1 ELSE 0 END)
    + (CASE WHEN CASE WHEN upper(exang) = 'TRUE' THEN TRUE WHEN upper(exang) = 'FALSE' THEN FALSE END THEN 1 ELSE 0 END) + (CASE WHEN oldpeak >= 2 THEN 1 ELSE 0 END) AS score
  FROM cohort_records)
SELECT age_group, count(*) AS total_count, CAST(sum(y) AS BIGINT) AS disease_count,
  CAST(round(CAST(sum(y) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS disease_rate_pct, CAST(round(CAST(avg(score) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_risk_score
FROM s GROUP BY age_group
