WITH spellings AS (
SELECT 'sex' AS variable, sex AS spelling, count(*) AS "rows" FROM cohort_records WHERE sex IS NOT NULL GROUP BY sex
UNION ALL
SELECT 'dataset' AS variable, dataset AS spelling, count(*) AS "rows" FROM cohort_records WHERE dataset IS NOT NULL GROUP BY dataset
UNION ALL
SELECT 'cp' AS variable, cp AS spelling, count(*) AS "rows" FROM cohort_records WHERE cp IS NOT NULL GROUP BY cp
UNION ALL
SELECT 'restecg' AS variable, restecg AS spelling, count(*) AS "rows" FROM cohort_records WHERE restecg IS NOT NULL GROUP BY restecg
UNION ALL
SELECT 'slope' AS variable, slope AS spelling, count(*) AS "rows" FROM cohort_records WHERE slope IS NOT NULL GROUP BY slope
UNION ALL
SELECT 'thal' AS variable, thal AS spelling, count(*) AS "rows" FROM cohort_records WHERE thal IS NOT NULL GROUP BY thal
UNION ALL
SELECT 'fbs' AS variable, fbs AS spelling, count(*) AS "rows" FROM cohort_records WHERE fbs IS NOT NULL GROUP BY fbs
UNION ALL
SELECT 'exang' AS variable, exang AS spelling, count(*) AS "rows" FROM cohort_records WHERE exang IS NOT NULL GROUP BY exang
), canon AS (SELECT *, lower(regexp_replace(spelling, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical FROM spellings)
SELECT variable, spelling, canonical, "rows", CAST(count(*) OVER (PARTITION BY variable, canonical) AS INTEGER) AS variants FROM canon
