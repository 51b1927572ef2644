SELECT id, patient_id, age, sex, dataset, cp, CASE WHEN trestbps <> 0 THEN CAST(trestbps AS DOUBLE) END AS trestbps, CASE WHEN (CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END) <> 0 THEN CASE WHEN regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)) THEN TRY_CAST(trim(chol, ' ') AS DOUBLE) END END AS chol, fbs, restecg, CASE WHEN thalch <> 0 THEN CAST(thalch AS DOUBLE) END AS thalch,
       exang, oldpeak, slope, ca, thal, num, exam_ts, loaded_at, comment
FROM cohort_records
