SELECT id, patient_id, age, sex, dataset, cp, trestbps, chol, CASE WHEN upper(fbs) = 'TRUE' THEN TRUE WHEN upper(fbs) = 'FALSE' THEN FALSE END AS fbs, restecg, thalch, CASE WHEN upper(exang) = 'TRUE' THEN TRUE WHEN upper(exang) = 'FALSE' THEN FALSE END AS exang,
       oldpeak, slope, ca, thal, num, exam_ts, loaded_at, comment
FROM cohort_records
