SELECT id, patient_id, age, trim(sex, ' ') AS sex, trim(dataset, ' ') AS dataset, trim(cp, ' ') AS cp, trestbps, chol, fbs, trim(restecg, ' ') AS restecg,
       thalch, exang, oldpeak, coalesce(nullif(trim(slope, ' '), ''), 'unknown') AS slope, ca,
       coalesce(nullif(trim(thal, ' '), ''), 'unknown') AS thal, num, exam_ts, loaded_at, comment
FROM cohort_records
