WITH
-- @enriched_cohort
, raw_typed AS (
  SELECT id, patient_id, CAST(age AS DOUBLE) AS age, sex, dataset, cp, CASE WHEN trestbps <> 0 THEN CAST(trestbps AS DOUBLE) END AS trestbps, CASE WHEN (CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END) <> 0 THEN CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END END AS chol, fbs, restecg,
         CASE WHEN thalch <> 0 THEN CAST(thalch AS DOUBLE) END AS thalch, exang, CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak, slope, CAST(ca AS DOUBLE) AS ca, thal,
         CAST(num AS DOUBLE) AS num, exam_ts, loaded_at, comment
  FROM cohort_records)
SELECT id, patient_id, age, sex, dataset, cp, coalesce(trestbps, m_trestbps) AS trestbps, coalesce(chol, m_chol) AS chol, fbs, restecg,
       coalesce(thalch, m_thalch) AS thalch, exang, coalesce(oldpeak, m_oldpeak) AS oldpeak, slope, ca, thal, num,
       exam_ts, loaded_at, comment
FROM raw_typed CROSS JOIN means
