WITH s AS (SELECT lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS site, * FROM cohort_records), measured AS (
  SELECT site, count(*) AS n, sum((
      CAST(age IS NULL AS INT) + CAST(coalesce(sex, '') = '' AS INT) + CAST(coalesce(cp, '') = '' AS INT) + CAST(coalesce(trestbps, 0) = 0 AS INT)
      + CAST(coalesce(chol, '') IN ('', '0') AS INT) + CAST(coalesce(fbs, '') = '' AS INT) + CAST(coalesce(restecg, '') = '' AS INT)
      + CAST(coalesce(thalch, 0) = 0 AS INT) + CAST(coalesce(exang, '') = '' AS INT) + CAST(oldpeak IS NULL AS INT) + CAST(coalesce(slope, '') = '' AS INT)
      + CAST(ca IS NULL AS INT) + CAST(coalesce(thal, '') = '' AS INT) + CAST(num IS NULL AS INT))) AS missing,
    count(*) FILTER (WHERE chol <> '' AND NOT (regexp_full_match(trim(chol, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim(chol, ' ') AS DOUBLE)), false)))
      + count(*) FILTER (WHERE upper(fbs) NOT IN ('TRUE', 'FALSE')) + count(*) FILTER (WHERE upper(exang) NOT IN ('TRUE', 'FALSE')) AS unparsable,
    count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_ts) > 7 * 86400000000) AS late
  FROM s GROUP BY site
), whole AS (SELECT site, count(*) AS different FROM (SELECT DISTINCT * FROM s) GROUP BY site), shares AS (
  SELECT m.site, n, 100.0 * missing / (14 * n) AS missing_pct, 100.0 * unparsable / (3 * n) AS unparsable_pct, 100.0 * (n - different) / n AS repeat_pct, 100.0 * late / n AS late_pct
  FROM measured m JOIN whole w ON m.site IS NOT DISTINCT FROM w.site
), scored AS (
  SELECT *, CAST(round(CAST((missing_pct + unparsable_pct + repeat_pct + late_pct) / 4 AS DECIMAL(38, 9)), 6) AS DOUBLE) AS score FROM shares
)
SELECT site, n AS "rows", missing_pct, unparsable_pct, repeat_pct, late_pct, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS follow_up_rank FROM scored
