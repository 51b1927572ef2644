WITH bad AS (
  SELECT 'chol' AS column_name, chol AS raw_value FROM cohort_records
  WHERE chol IS NOT NULL AND chol <> '' AND NOT (
    regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)), false))
  UNION ALL
  SELECT 'fbs', fbs FROM cohort_records WHERE fbs IS NOT NULL AND upper(fbs) NOT IN ('TRUE', 'FALSE')
  UNION ALL
  SELECT 'exang', exang FROM cohort_records WHERE exang IS NOT NULL AND upper(exang) NOT IN ('TRUE', 'FALSE')
)
SELECT column_name, raw_value, count(*) AS "rows" FROM bad GROUP BY column_name, raw_value
