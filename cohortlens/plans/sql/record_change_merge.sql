WITH latest AS (
  SELECT * FROM cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), ch AS (
  SELECT * FROM record_changes WHERE op IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY change_id DESC) = 1
)
SELECT id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num,
       exam_ts, comment, loaded_at AS updated_at, CAST(NULL AS BIGINT) AS last_change_id
FROM latest WHERE id NOT IN (SELECT record_id FROM ch)
UNION ALL
SELECT record_id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num,
       exam_ts, CAST(NULL AS VARCHAR), changed_at, change_id
FROM ch WHERE op <> 'delete'
