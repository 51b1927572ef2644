WITH counts AS (
SELECT 'sex' AS variable, sex AS category, count(*) AS "count" FROM cohort_records GROUP BY sex
UNION ALL
SELECT 'dataset' AS variable, dataset AS category, count(*) AS "count" FROM cohort_records GROUP BY dataset
UNION ALL
SELECT 'cp' AS variable, cp AS category, count(*) AS "count" FROM cohort_records GROUP BY cp
UNION ALL
SELECT 'restecg' AS variable, restecg AS category, count(*) AS "count" FROM cohort_records GROUP BY restecg
UNION ALL
SELECT 'slope' AS variable, slope AS category, count(*) AS "count" FROM cohort_records GROUP BY slope
UNION ALL
SELECT 'thal' AS variable, thal AS category, count(*) AS "count" FROM cohort_records GROUP BY thal
), ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY variable ORDER BY "count" DESC, category ASC NULLS LAST) AS INTEGER) AS "rank" FROM counts)
SELECT variable, "rank", category, "count" FROM ranked WHERE "rank" <= 10
