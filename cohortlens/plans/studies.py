"""Named queries that follow patients, readers, devices and sites, and use the risk model.

Like those in ``queries``, each takes a session and the folder with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import normalize_key, utc_date
from cohortlens.operators import followup, quality, readings, records, screening
from cohortlens.operators import model as ml
from cohortlens.operators.clean import clean
from cohortlens.operators.derive import enrich, with_site
from cohortlens.operators.summarize import standardised_rates
from cohortlens.plans import jobs
from cohortlens.plans.queries import (
    CLINICAL_COLUMNS,
    COHORT_CSV_FIELDS,
    IMAGE_COLUMNS,
    enriched_records,
    latest_records,
    parsed_uploads,
    raw_records,
    write_keyed,
)
from cohortlens.sources.tables import join_path, new_run_dir, read_table
from cohortlens.study import HEART_STUDY

S = HEART_STUDY
#: Different patients that a released group must hold.
LEAST_PATIENTS = 5


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def _with_region(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """``df`` with the region of its site; null where the site is missing or unknown."""
    sites = read_table(spark, root, "sites").select(F.col("site_code").alias("site"), "region")
    return with_site(df, S).join(sites, "site", "left")


# --- Patients over time ------------------------------------------------------------------------


def disease_free_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long patients stay free of disease, by their risk level at the first exam."""
    current = latest_records(spark, root).drop("comment")
    current = _written(current, join_path(new_run_dir(spark, "disease_free_survival"), "current_records"))
    exams = enrich(clean(current, S), S).where(F.col(S.patient_id_column).isNotNull() & F.col(S.grade_column).isNotNull())
    times = followup.time_to_event(
        exams, S.patient_id_column, S.record_id_column, S.exam_time_column, F.col(S.grade_column) > 0, S.level_column
    )
    return followup.survival_curve(times, S.level_column)


def patient_outcome_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each patient's diagnosis grade rises, falls or stays from one exam to the next."""
    needed = [S.patient_id_column, S.exam_time_column, S.grade_column]
    current = records.latest_per_key(raw_records(spark, root), S.record_id_column, S.arrival_time_column, needed)
    return followup.outcome_transitions(current, S.patient_id_column, S.record_id_column, S.exam_time_column, S.grade_column)


def matched_controls_job(spark: SparkSession, root: str) -> DataFrame:
    """Patients with disease, each paired with one without it of the same site, sex and age."""
    needed = [S.patient_id_column, S.exam_time_column, S.grade_column, S.site_column, S.sex_column, S.age_column]
    current = records.latest_per_key(raw_records(spark, root), S.record_id_column, S.arrival_time_column, needed)
    row = F.struct("id", "num", "age", normalize_key(F.col("sex")).alias("sex"), normalize_key(F.col("dataset")).alias("site"))
    last = current.where("patient_id is not null").groupBy("patient_id").agg(F.max_by(row, F.struct("exam_ts", "id")).alias("last"))
    people = last.select("last.*").where("num is not null and age is not null and sex != '' and site != ''")
    pairs = followup.match_controls(people.withColumn("is_case", F.col("num") > 0), "id", "is_case", ["site", "sex", "age"])
    return _written(pairs, join_path(new_run_dir(spark, "matched_controls_job"), "pairs"))


# --- Record state ------------------------------------------------------------------------------


def risk_level_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose risk level moves once the sites' later corrections are applied."""
    run = new_run_dir(spark, "risk_level_changes_job")
    image = [c for c in IMAGE_COLUMNS if c != "comment"]
    before = _written(latest_records(spark, root).select(*image, S.arrival_time_column), join_path(run, "current_records"))
    means = jobs.materialize_means(before, join_path(run, "imputation_means"), S)
    state = records.record_state(before, image, "id", S.arrival_time_column)
    merged = records.current_records(records.apply_changes(state, read_table(spark, root, "record_changes"), "id", image))

    def scored(rows: DataFrame, when: str) -> DataFrame:
        e = enrich(clean(rows, S, means=means), S)
        return e.select("id", "patient_id", F.col(S.score_column).alias(f"score_{when}"), F.col(S.level_column).alias(f"level_{when}"))

    # Records without a change keep their row and so their level.
    after = scored(merged.where("last_change_id is not null"), "after")
    moved = scored(before, "before").drop("patient_id").join(after, "id").where("level_before != level_after")
    moved = moved.select("id", "patient_id", "score_before", "score_after", "level_before", "level_after")
    return _written(moved, join_path(run, "risk_level_changes"))


def record_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each exam record with the time it was in force."""
    history = records.record_history(
        raw_records(spark, root), read_table(spark, root, "record_changes"), S.record_id_column, S.arrival_time_column, IMAGE_COLUMNS
    )
    path = join_path(new_run_dir(spark, "record_history_job"), "record_history")
    write_keyed(history, path, S.record_id_column)
    return spark.read.parquet(path)


# --- Readings ------------------------------------------------------------------------------------


def reader_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well each two clinicians agree on the resting ECG class of exams that both have read."""
    return readings.reader_agreement(read_table(spark, root, "exam_readings"))


def ecg_reread_list(spark: SparkSession, root: str) -> DataFrame:
    """Exams whose filed resting ECG class differs from what most of their readers saw."""
    current = records.latest_per_key(raw_records(spark, root), S.record_id_column, S.arrival_time_column, ["restecg"])
    return readings.exams_to_reread(current, read_table(spark, root, "exam_readings"), S.record_id_column, "restecg")


def device_st_depression_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ECG device measures another ST depression than the site's other devices."""
    return readings.device_check(read_table(spark, root, "exam_readings"), S.alpha)


# --- Sites ---------------------------------------------------------------------------------------


def site_standardised_disease_rate(spark: SparkSession, root: str) -> DataFrame:
    """Disease rates of the sites, allowing for the age and sex of their patients."""
    return standardised_rates(with_site(enriched_records(spark, root), S), "site", [S.age_band_column, S.sex_column], S.target_column)


def site_data_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Sites ranked by how much of their data is missing, unreadable, sent again or late."""
    return quality.site_quality_scores(
        with_site(raw_records(spark, root), S),
        "site",
        S.record_id_column,
        S.exam_time_column,
        S.arrival_time_column,
        CLINICAL_COLUMNS,
        ("chol",),
        S.flag_columns,
        zero_cols=("trestbps", "thalch"),
        zero_text_cols=("chol",),
        late_after_days=S.late_after_days,
    )


def deidentified_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned exam records for research outside: no ids, sites, dates or notes, and no group of few patients."""
    run = new_run_dir(spark, "deidentified_release_job")
    rows = _with_region(enriched_records(spark, root), spark, root)
    rows = rows.withColumn("exam_year", F.year(utc_date(F.col(S.exam_time_column))))
    keys = ["region", "exam_year", S.age_band_column, S.sex_column]
    measures = [c for c in CLINICAL_COLUMNS if c not in (S.age_column, S.sex_column)]
    rows = _written(rows.select(*keys, S.patient_id_column, *measures), join_path(run, "candidates"))
    released, groups = quality.withhold_small_groups(rows, keys, S.patient_id_column, LEAST_PATIENTS)
    withheld = groups.agg(F.coalesce(F.sum(F.when(~F.col("released"), F.col("rows"))), F.lit(0)).alias("withheld_rows"))
    withheld.write.parquet(join_path(run, "withheld"))
    return _written(released.select(*keys, *measures), join_path(run, "released"))


# --- The risk model ------------------------------------------------------------------------------


def risk_factor_odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    """What each factor of the risk score does to the odds of disease, the others being equal."""
    return ml.factor_odds_ratios(enriched_records(spark, root), S.score_rules, S.target_column)


def risk_model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed disease rates next to the model's probabilities, in ten equal groups of rising probability."""
    run = new_run_dir(spark, "risk_model_calibration")
    scored = jobs.fit_risk_model(raw_records(spark, root), join_path(run, "risk_model"), S)
    return screening.equal_groups(scored, "probability", S.target_column, 10, join_path(run, "ranked"))


def risk_model_region_validation(spark: SparkSession, root: str) -> DataFrame:
    """How well the risk model predicts in regions it was not fitted to, next to the risk score."""
    run = new_run_dir(spark, "risk_model_region_validation")
    rows = _with_region(enriched_records(spark, root), spark, root)
    inputs = rows.select("region", S.target_column, S.score_column, *[e.alias(n) for n, e in ml.risk_features(S).items()])
    return jobs.validate_by_group(_written(inputs, join_path(run, "inputs")), "region", run, S)


def upload_risk_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Disease probabilities of uploaded records, by the saved model and without refitting it."""
    run = new_run_dir(spark, "upload_risk_scoring_job")
    saved = join_path(run, "risk_model")
    jobs.fit_risk_model(raw_records(spark, root), saved, S)
    accepted, _ = parsed_uploads(spark, root)
    return _written(jobs.score_records(accepted, saved, ["file_id", "line_no", "id"], S), join_path(run, "scored_uploads"))


def csv_cohort_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole cohort report from the sites' uploaded CSV files; returns the cleaned table."""
    output = join_path(new_run_dir(spark, "csv_cohort_report_job"), "exports")
    return jobs.upload_report(read_table(spark, root, "upload_lines"), COHORT_CSV_FIELDS, output, S)
