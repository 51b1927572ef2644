WITH
-- @enriched_cohort
SELECT id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num,
       exam_ts, loaded_at, comment
FROM cleaned
