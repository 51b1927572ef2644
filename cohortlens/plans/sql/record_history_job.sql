WITH delivered AS (SELECT * FROM cohort_records QUALIFY row_number() OVER (PARTITION BY id, loaded_at) = 1), entries AS (
  SELECT id, CAST(NULL AS BIGINT) AS change_id, loaded_at AS since, false AS gone, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num, exam_ts, comment FROM delivered
  UNION ALL
  SELECT record_id, change_id, changed_at, op = 'delete', patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num, exam_ts, NULL FROM record_changes WHERE op IN ('insert', 'update', 'delete')
), dated AS (
  SELECT *, max(since) OVER w AS valid_from, CAST(count(*) FILTER (WHERE NOT gone) OVER w AS INTEGER) AS version
  FROM entries WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST, since ROWS UNBOUNDED PRECEDING)
), ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST, since) AS valid_to FROM dated)
SELECT id, version, change_id, valid_from, valid_to, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num, exam_ts, comment FROM ended WHERE NOT gone
