WITH
-- @enriched_cohort
SELECT * FROM (VALUES
  ('01_descriptive_stats', CAST(5 AS BIGINT)),
  ('02_categorical_frequencies', (SELECT count(DISTINCT sex) + (count(*) FILTER (WHERE sex IS NULL) > 0)::INT
      + count(DISTINCT cp) + (count(*) FILTER (WHERE cp IS NULL) > 0)::INT
      + count(DISTINCT dataset) + (count(*) FILTER (WHERE dataset IS NULL) > 0)::INT
      + count(DISTINCT restecg) + (count(*) FILTER (WHERE restecg IS NULL) > 0)::INT
      + count(DISTINCT slope) + count(DISTINCT thal) FROM cohort)),
  ('03_correlation_matrix', 6), ('04_target_correlations', 5), ('05_ttest_results', 5), ('06_chi_square_results', 5),
  ('07_group_summary', (SELECT count(DISTINCT has_heart_disease) FROM cohort)),
  ('08_risk_by_age_group', (SELECT count(DISTINCT age_group) FROM cohort)),
  ('09_risk_by_sex', (SELECT count(*) FROM (SELECT DISTINCT sex FROM cohort))),
  ('10_risk_level_distribution', (SELECT count(DISTINCT risk_level) FROM cohort)),
  ('11_severity_distribution', (SELECT count(DISTINCT severity) FROM cohort)),
  ('12_age_sex_crosstab', (SELECT count(*) FROM (SELECT DISTINCT age_group, sex FROM cohort))),
  ('13_full_transformed_data', (SELECT count(*) FROM cohort))
) t(table_name, row_count)
