SELECT id, patient_id, CAST(age AS DOUBLE) AS age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang,
       CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak, slope, CAST(ca AS DOUBLE) AS ca, thal, CAST(num AS DOUBLE) AS num,
       exam_ts, loaded_at, comment
FROM cohort_records
