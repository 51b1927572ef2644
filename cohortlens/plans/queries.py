"""Named queries over a folder of cohort tables.

Each function takes a session and the folder holding the tables
(``cohort_records.parquet``, ``record_changes.parquet``, ``sites.parquet``,
``upload_files.parquet``, ``upload_lines.parquet``) and returns a DataFrame.
Queries that must write a table (a job's output, a model) write it to a fresh
folder under the session's shared checkpoint folder and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import band, binarize, normalize_key, recode, round_half_up
from cohortlens.operators import clean as cl
from cohortlens.operators import profile as prof
from cohortlens.operators import quality, records, screening, stats, summarize
from cohortlens.operators.derive import enrich
from cohortlens.operators.uploads import manifest_check
from cohortlens.plans import jobs
from cohortlens.sources.csv import parse_csv_lines, read_csv, write_csv
from cohortlens.sources.tables import join_path, new_run_dir, read_table, table_path
from cohortlens.study import HEART_STUDY

S = HEART_STUDY
RECORDS = "cohort_records"

# The 16 columns of a site's upload file, in order, with their types.
COHORT_CSV_FIELDS = (
    ("id", "bigint"),
    ("age", "int"),
    ("sex", "string"),
    ("dataset", "string"),
    ("cp", "string"),
    ("trestbps", "int"),
    ("chol", "string"),
    ("fbs", "string"),
    ("restecg", "string"),
    ("thalch", "int"),
    ("exang", "string"),
    ("oldpeak", "double"),
    ("slope", "string"),
    ("ca", "int"),
    ("thal", "string"),
    ("num", "int"),
)
# Columns of a record image in the change feed and in the merged record table.
IMAGE_COLUMNS = (
    "id", "patient_id", "age", "sex", "dataset", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalch", "exang", "oldpeak", "slope", "ca", "thal", "num", "exam_ts", "comment",
)
# Clinical columns profiled per site.
CLINICAL_COLUMNS = (
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalch", "exang", "oldpeak", "slope", "ca", "thal", "num",
)


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def cleaned_records(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean(raw_records(spark, root), S)


def enriched_records(spark: SparkSession, root: str) -> DataFrame:
    return enrich(cleaned_records(spark, root), S)


def _with_site(df: DataFrame) -> DataFrame:
    return df.withColumn("site", normalize_key(F.col(S.site_column)))


# --- Cleaning steps ------------------------------------------------------------------


def parse_booleans(spark: SparkSession, root: str) -> DataFrame:
    return cl.parse_booleans(raw_records(spark, root), S.flag_columns)


def zero_as_null(spark: SparkSession, root: str) -> DataFrame:
    return cl.zero_as_null(raw_records(spark, root), S.zero_missing_columns)


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    return cl.cast_numeric(raw_records(spark, root), S.zero_valid_columns)


def trim_categories(spark: SparkSession, root: str) -> DataFrame:
    return cl.trim_categories(raw_records(spark, root), S.category_columns)


def imputation_means(spark: SparkSession, root: str) -> DataFrame:
    return jobs.compute_means(raw_records(spark, root), S)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    typed = cl.typed_for_imputation(raw_records(spark, root), S)
    return cl.impute_mean(typed, S.impute_columns, scale=S.impute_scale)


def fill_category(spark: SparkSession, root: str) -> DataFrame:
    trimmed = cl.trim_categories(raw_records(spark, root), S.category_columns)
    return cl.fill_category(trimmed, S.unknown_fill_columns, S.unknown_label)


def fill_sentinel(spark: SparkSession, root: str) -> DataFrame:
    cast = cl.cast_numeric(raw_records(spark, root), S.zero_valid_columns)
    return cl.fill_sentinel(cast, S.sentinel_columns, S.sentinel_value)


def cohort_clean_job(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.clean_job(raw_records(spark, root), new_run_dir(spark, "cohort_clean_job"), S)
    return spark.read.parquet(out["cleaned"])


# --- Derived columns -------------------------------------------------------------------


def binary_target(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_records(spark, root)
    return raw.select("id", "num", binarize(F.col("num"), 0).alias(S.target_column))


def age_band(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_records(spark, root)
    return raw.select("id", "age", band(F.col("age"), S.age_edges, S.age_labels, "left").alias(S.age_band_column))


def severity_label(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_records(spark, root)
    return raw.select("id", "num", recode(F.col("num"), S.severity_labels, S.severity_default).alias(S.severity_column))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    return enriched_records(spark, root).select("id", S.score_column)


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    return enriched_records(spark, root).select("id", S.score_column, S.level_column)


def cohort_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.enrich_job(raw_records(spark, root), new_run_dir(spark, "cohort_enrich_job"), S)
    return spark.read.parquet(out[S.export_names[12]])


# --- Profiling -----------------------------------------------------------------------------


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return prof.table_shape(raw_records(spark, root))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.missing_counts(raw_records(spark, root), ("", "NA"))


def missing_percent(spark: SparkSession, root: str) -> DataFrame:
    return prof.missing_percent(raw_records(spark, root), ("",))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return prof.numeric_summary(raw_records(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return prof.top_values(raw_records(spark, root), S.profile_top_columns, 10)


def category_spellings(spark: SparkSession, root: str) -> DataFrame:
    cols = ("sex", "dataset", "cp", "restecg", "slope", "thal", "fbs", "exang")
    return prof.category_spellings(raw_records(spark, root), cols)


def unparsable_values(spark: SparkSession, root: str) -> DataFrame:
    return prof.unparsable_values(raw_records(spark, root), ("chol",), S.flag_columns)


def site_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = _with_site(raw_records(spark, root))
    return prof.missing_by_group(raw, "site", CLINICAL_COLUMNS, zero_cols=("trestbps", "thalch"), zero_text_cols=("chol",))


def raw_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.raw_profile_job(raw_records(spark, root), new_run_dir(spark, "raw_profile_job"), S)


# --- Report tables --------------------------------------------------------------------------


def _report_table(spark: SparkSession, root: str, index: int) -> DataFrame:
    return jobs.report_table(enriched_records(spark, root), S.export_names[index], S)


def descriptive_stats(spark: SparkSession, root: str) -> DataFrame:
    return summarize.descriptive_stats(enriched_records(spark, root), S.measure_columns)


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return summarize.frequencies(enriched_records(spark, root), S.frequency_columns)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = list(S.measure_columns) + [S.target_column]
    return stats.correlation_matrix(enriched_records(spark, root), cols, nulls="zero")


def correlation_matrix_pairwise(spark: SparkSession, root: str) -> DataFrame:
    cols = list(S.measure_columns) + [S.target_column]
    return stats.correlation_matrix(enriched_records(spark, root), cols, nulls="pairwise")


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.target_correlations(enriched_records(spark, root), S.measure_columns, S.target_column, nulls="zero")


def t_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.t_test(enriched_records(spark, root), S.measure_columns, S.target_column, S.alpha)


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    return stats.contingency(enriched_records(spark, root), S.test_columns, S.target_column)


def chi_square(spark: SparkSession, root: str) -> DataFrame:
    return stats.chi_square(enriched_records(spark, root), S.test_columns, S.target_column, S.alpha)


def cramers_v(spark: SparkSession, root: str) -> DataFrame:
    return stats.cramers_v(enriched_records(spark, root), S.test_columns, S.target_column)


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 6)


def risk_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 7)


def risk_by_sex(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 8)


def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 9)


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 10)


def age_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return _report_table(spark, root, 11)


def outcome_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return summarize.rate_by_category(enriched_records(spark, root), S.rate_columns, S.target_column)


def yearly_disease_trend(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_records(spark, root)
    return summarize.yearly_trend(e, S.exam_time_column, S.target_column, S.score_column, S.age_column)


# --- Per-site analyses ------------------------------------------------------------------------


def site_risk_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    e = _with_site(enriched_records(spark, root))
    return summarize.outcome_rates(e, ["site", S.age_band_column], S.target_column, S.score_column)


def _site_totals(e: DataFrame) -> DataFrame:
    return e.groupBy("site").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(S.target_column).cast("bigint").alias("disease_count"),
        F.sum(S.score_column).cast("bigint").alias("_score_sum"),
        F.avg("age").alias("_age"),
        F.avg("trestbps").alias("_bp"),
        F.avg("chol").alias("_chol"),
    )


def site_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    totals = _site_totals(_with_site(enriched_records(spark, root)))
    sites = read_table(spark, root, "sites")
    joined = quality.match_sites(totals, "site", sites, "site_code", ["site_name", "region"])
    return joined.select(
        "site",
        "site_name",
        "region",
        "total_count",
        "disease_count",
        round_half_up(F.col("disease_count") * 100.0 / F.col("total_count"), 2).alias("disease_rate_pct"),
        round_half_up(F.col("_score_sum") / F.col("total_count"), 2).alias("avg_risk_score"),
        round_half_up(F.col("_age"), 2).alias("avg_age"),
        round_half_up(F.col("_bp"), 2).alias("avg_bp"),
        round_half_up(F.col("_chol"), 2).alias("avg_cholesterol"),
    )


def region_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    totals = _site_totals(_with_site(enriched_records(spark, root)))
    sites = read_table(spark, root, "sites").select(F.col("site_code"), "region")
    joined = totals.join(sites, totals["site"] == sites["site_code"], "left")
    per_region = joined.groupBy("region").agg(
        F.count("site_code").alias("sites"),
        F.sum("total_count").cast("bigint").alias("total_count"),
        F.sum("disease_count").cast("bigint").alias("disease_count"),
        F.sum("_score_sum").alias("_score_sum"),
    )
    return per_region.select(
        "region",
        "sites",
        "total_count",
        "disease_count",
        round_half_up(F.col("disease_count") * 100.0 / F.col("total_count"), 2).alias("disease_rate_pct"),
        round_half_up(F.col("_score_sum") / F.col("total_count"), 2).alias("avg_risk_score"),
    )


def site_t_test(spark: SparkSession, root: str) -> DataFrame:
    e = _with_site(enriched_records(spark, root))
    return stats.grouped_t_test(e, "site", S.measure_columns, S.target_column, S.alpha)


def site_chi_square(spark: SparkSession, root: str) -> DataFrame:
    e = _with_site(enriched_records(spark, root))
    return stats.grouped_chi_square(e, "site", S.test_columns, S.target_column, S.alpha)


# --- Feed quality -----------------------------------------------------------------------------


def orphan_site_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_values(raw_records(spark, root), S.site_column, read_table(spark, root, "sites"), "site_code")


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(_with_site(raw_records(spark, root)), "site", S.record_id_column)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    raw = _with_site(raw_records(spark, root))
    return quality.late_arrivals(raw, "site", S.exam_time_column, S.arrival_time_column, S.late_after_days)


def approx_distinct_patients_by_site(spark: SparkSession, root: str) -> DataFrame:
    return screening.approx_distinct_by_group(_with_site(raw_records(spark, root)), "site", S.patient_id_column)


# --- Record state ----------------------------------------------------------------------------


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per record id: the latest delivery."""
    return records.latest_per_key(raw_records(spark, root), S.record_id_column, S.arrival_time_column)


def write_keyed(df: DataFrame, path: str, key: str) -> None:
    """Write a table hash-partitioned by ``key`` and sorted by it within files."""
    df.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def record_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    path = join_path(new_run_dir(spark, "record_dedup_latest"), "current_records")
    write_keyed(latest_records(spark, root), path, S.record_id_column)
    return spark.read.parquet(path)


def merged_state(spark: SparkSession, root: str) -> DataFrame:
    """Record state after applying the whole change feed to the latest records."""
    start = records.record_state(latest_records(spark, root), IMAGE_COLUMNS, "id", S.arrival_time_column)
    changes = read_table(spark, root, "record_changes")
    return records.apply_changes(start, changes, "id", IMAGE_COLUMNS)


def record_change_merge(spark: SparkSession, root: str) -> DataFrame:
    path = join_path(new_run_dir(spark, "record_change_merge"), "merged_records")
    write_keyed(records.current_records(merged_state(spark, root)), path, "id")
    return spark.read.parquet(path)


def patient_exam_summary(spark: SparkSession, root: str) -> DataFrame:
    needed = [S.patient_id_column, S.site_column, S.exam_time_column, S.grade_column]
    latest = _with_site(records.latest_per_key(raw_records(spark, root), S.record_id_column, S.arrival_time_column, needed))
    return quality.patient_summary(latest, S.patient_id_column, S.record_id_column, "site", S.exam_time_column, S.grade_column)


# --- Screening and distributions -----------------------------------------------------------


def risk_score_calibration(spark: SparkSession, root: str) -> DataFrame:
    return screening.calibration(enriched_records(spark, root), S.score_column, S.target_column)


def risk_score_roc(spark: SparkSession, root: str) -> DataFrame:
    return screening.roc_table(enriched_records(spark, root), S.score_column, S.target_column, range(0, 11))


def risk_score_auc(spark: SparkSession, root: str) -> DataFrame:
    return screening.auc(enriched_records(spark, root), S.score_column, S.target_column)


def measure_histogram(spark: SparkSession, root: str) -> DataFrame:
    return screening.histogram(cleaned_records(spark, root), S.measure_columns, 10)


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return screening.approx_quantiles(cleaned_records(spark, root), S.measure_columns)


def disease_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fit_risk_model(raw_records(spark, root), new_run_dir(spark, "disease_risk_model")).select("id", "probability")


# --- Files --------------------------------------------------------------------------------------


def parsed_uploads(spark: SparkSession, root: str, work: str | None = None) -> tuple[DataFrame, DataFrame]:
    return parse_csv_lines(read_table(spark, root, "upload_lines"), COHORT_CSV_FIELDS, work=work)


def cohort_csv_load(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "cohort_csv_load")
    accepted, quarantined = parsed_uploads(spark, root, join_path(run, "parsed"))
    accepted.write.mode("overwrite").parquet(join_path(run, "accepted"))
    quarantined.write.mode("overwrite").parquet(join_path(run, "quarantine"))
    return spark.read.parquet(join_path(run, "accepted"))


def upload_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "upload_manifest_check")
    parsed = parsed_uploads(spark, root, join_path(run, "parsed"))
    out = manifest_check(read_table(spark, root, "upload_files"), read_table(spark, root, "upload_lines"), *parsed)
    out.write.mode("overwrite").parquet(join_path(run, "file_validation"))
    return spark.read.parquet(join_path(run, "file_validation"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    table = risk_by_age_group(spark, root)
    folder = join_path(new_run_dir(spark, "csv_sink"), "08_risk_by_age_group")
    write_csv(table, folder, single_file=True)
    write_csv(table, folder, single_file=True)
    return read_csv(spark, folder, table.schema)


def full_export_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    table = enriched_records(spark, root)
    folder = join_path(new_run_dir(spark, "full_export_csv_round_trip"), S.export_names[12])
    write_csv(table, folder, single_file=False)
    # Comments may hold line breaks.
    return read_csv(spark, folder, table.schema, multi_line=True)


def cohort_report_job(spark: SparkSession, root: str) -> DataFrame:
    output = join_path(new_run_dir(spark, "cohort_report_job"), "exports")
    return jobs.cohort_report(spark, table_path(root, RECORDS), output, S)
