SELECT * FROM (VALUES
  ('table_shape', CAST(20 AS BIGINT)), ('missing_counts', 20), ('missing_percent', 20), ('numeric_summary', 8),
  ('top_values', (SELECT count(*) FROM (SELECT v, c, row_number() OVER (PARTITION BY v ORDER BY n DESC, c ASC NULLS LAST) AS rk FROM (
  SELECT 'sex' AS v, sex AS c, count(*) AS n FROM cohort_records GROUP BY 2 UNION ALL
  SELECT 'dataset', dataset, count(*) FROM cohort_records GROUP BY 2 UNION ALL
  SELECT 'cp', cp, count(*) FROM cohort_records GROUP BY 2 UNION ALL
  SELECT 'restecg', restecg, count(*) FROM cohort_records GROUP BY 2 UNION ALL
  SELECT 'slope', slope, count(*) FROM cohort_records GROUP BY 2 UNION ALL
  SELECT 'thal', thal, count(*) FROM cohort_records GROUP BY 2) g) r WHERE rk <= 10))
) t(table_name, row_count)
