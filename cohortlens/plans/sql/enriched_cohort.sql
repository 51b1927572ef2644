typed AS (
  SELECT
    id, patient_id,
    CAST(age AS DOUBLE) AS age,
    trim(sex, ' ') AS sex,
    trim(dataset, ' ') AS dataset,
    trim(cp, ' ') AS cp,
    CASE WHEN trestbps <> 0 THEN CAST(trestbps AS DOUBLE) END AS trestbps,
    CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE))
              AND TRY_CAST(trim(chol, ' ') AS DOUBLE) <> 0
         THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END AS chol,
    CASE WHEN upper(fbs) = 'TRUE' THEN TRUE WHEN upper(fbs) = 'FALSE' THEN FALSE END AS fbs,
    trim(restecg, ' ') AS restecg,
    CASE WHEN thalch <> 0 THEN CAST(thalch AS DOUBLE) END AS thalch,
    CASE WHEN upper(exang) = 'TRUE' THEN TRUE WHEN upper(exang) = 'FALSE' THEN FALSE END AS exang,
    CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak,
    trim(slope, ' ') AS slope,
    CAST(ca AS DOUBLE) AS ca,
    trim(thal, ' ') AS thal,
    CAST(num AS DOUBLE) AS num,
    exam_ts, loaded_at, comment
  FROM cohort_records
),
means AS (
  SELECT
    CAST(round(CAST(avg(trestbps) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS m_trestbps,
    CAST(round(CAST(avg(chol) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS m_chol,
    CAST(round(CAST(avg(thalch) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS m_thalch,
    CAST(round(CAST(avg(oldpeak) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS m_oldpeak
  FROM typed
),
cleaned AS (
  SELECT
    id, patient_id, age, sex, dataset, cp,
    coalesce(trestbps, m_trestbps) AS trestbps,
    coalesce(chol, m_chol) AS chol,
    fbs, restecg,
    coalesce(thalch, m_thalch) AS thalch,
    exang,
    coalesce(oldpeak, m_oldpeak) AS oldpeak,
    coalesce(nullif(slope, ''), 'unknown') AS slope,
    coalesce(ca, -1.0) AS ca,
    coalesce(nullif(thal, ''), 'unknown') AS thal,
    num, exam_ts, loaded_at, comment
  FROM typed CROSS JOIN means
),
enriched AS (
  SELECT *,
    CAST(CASE WHEN num > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_heart_disease,
    CASE WHEN age < 40 THEN 'Under 40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
         WHEN age < 70 THEN '60-69' ELSE '70+' END AS age_group,
    CAST((CASE WHEN age >= 55 THEN 1 ELSE 0 END)
       + (CASE WHEN sex = 'Male' THEN 1 ELSE 0 END)
       + (CASE WHEN cp = 'asymptomatic' THEN 2 ELSE 0 END)
       + (CASE WHEN trestbps >= 140 THEN 1 ELSE 0 END)
       + (CASE WHEN chol >= 240 THEN 1 ELSE 0 END)
       + (CASE WHEN fbs THEN 1 ELSE 0 END)
       + (CASE WHEN exang THEN 1 ELSE 0 END)
       + (CASE WHEN oldpeak >= 2 THEN 1 ELSE 0 END) AS INTEGER) AS risk_score,
    CASE WHEN num = 0 THEN 'None' WHEN num = 1 THEN 'Mild' WHEN num = 2 THEN 'Moderate' ELSE 'Severe' END AS severity
  FROM cleaned
),
cohort AS (
  SELECT *, CASE WHEN risk_score <= 2 THEN 'Low' WHEN risk_score <= 4 THEN 'Medium' ELSE 'High' END AS risk_level
  FROM enriched
)
