WITH s AS (SELECT *, lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site FROM cohort_records), m AS (
SELECT site, 'age' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE age IS NULL) AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'sex' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE sex IS NULL OR sex = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'cp' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE cp IS NULL OR cp = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'trestbps' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE trestbps IS NULL OR trestbps = 0) AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'chol' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE chol IS NULL OR chol = '' OR chol = '0') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'fbs' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE fbs IS NULL OR fbs = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'restecg' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE restecg IS NULL OR restecg = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'thalch' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE thalch IS NULL OR thalch = 0) AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'exang' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE exang IS NULL OR exang = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'oldpeak' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE oldpeak IS NULL) AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'slope' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE slope IS NULL OR slope = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'ca' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE ca IS NULL) AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'thal' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE thal IS NULL OR thal = '') AS missing FROM s GROUP BY site
UNION ALL
SELECT site, 'num' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE num IS NULL) AS missing FROM s GROUP BY site
) SELECT site, column_name, "rows", missing, CAST(round(CAST(missing * 100.0 / "rows" AS DECIMAL(38, 9)), 2) AS DOUBLE) AS missing_pct FROM m
