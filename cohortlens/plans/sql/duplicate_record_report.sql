WITH s AS (SELECT *, lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site FROM cohort_records),
d AS (SELECT site, id, count(*) AS copies FROM s GROUP BY site, id, patient_id, age, sex, dataset, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal, num, exam_ts, loaded_at, comment),
k AS (SELECT site, id, count(*) AS variants, sum(copies) AS n FROM d GROUP BY site, id)
SELECT site, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_ids, CAST(sum(n) - sum(variants) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE variants >= 2) AS conflicting_ids
FROM k GROUP BY site
