WITH before AS (SELECT * FROM main.cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1), last_change AS (
  SELECT * FROM record_changes WHERE op IN ('insert', 'update', 'delete') QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY change_id DESC) = 1
), both_states AS (
  SELECT 'before' AS state, id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num FROM before
  UNION ALL
  SELECT 'after', record_id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num FROM last_change WHERE op <> 'delete'
), typed AS (
  SELECT state, id, patient_id, age, trim(sex, ' ') AS sex, trim(cp, ' ') AS cp, nullif(trestbps, 0) AS trestbps, upper(fbs) = 'TRUE' AS fbs, upper(exang) = 'TRUE' AS exang,
    CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak,
    CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN nullif(TRY_CAST(trim(chol, ' ') AS DOUBLE), 0) END AS chol
  FROM both_states
), means AS (
  SELECT round(CAST(avg(trestbps) AS DECIMAL(38, 9)), 1) AS trestbps, round(CAST(avg(chol) AS DECIMAL(38, 9)), 1) AS chol, round(CAST(avg(oldpeak) AS DECIMAL(38, 9)), 1) AS oldpeak
  FROM typed WHERE state = 'before'
), scored AS (
  SELECT state, id, patient_id, CAST(coalesce(CAST(age >= 55 AS INT), 0) + coalesce(CAST(sex = 'Male' AS INT), 0) + 2 * coalesce(CAST(cp = 'asymptomatic' AS INT), 0)
    + CAST(coalesce(t.trestbps, m.trestbps) >= 140 AS INT) + CAST(coalesce(t.chol, m.chol) >= 240 AS INT) + coalesce(CAST(fbs AS INT), 0) + coalesce(CAST(exang AS INT), 0)
    + CAST(coalesce(t.oldpeak, m.oldpeak) >= 2 AS INT) AS INTEGER) AS score
  FROM typed t CROSS JOIN means m
), leveled AS (SELECT *, CASE WHEN score <= 2 THEN 'Low' WHEN score <= 4 THEN 'Medium' ELSE 'High' END AS level FROM scored)
SELECT b.id, a.patient_id, b.score AS score_before, a.score AS score_after, b.level AS level_before, a.level AS level_after
FROM leveled b JOIN leveled a USING (id) WHERE b.state = 'before' AND a.state = 'after' AND a.level <> b.level
