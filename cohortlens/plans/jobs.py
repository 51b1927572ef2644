"""End-to-end jobs: profile, clean, enrich and report a raw cohort table.

The report job is built so that each stage runs once:

1. the raw table is profiled (five small tables);
2. the imputation means are computed in one pass and written (one row);
3. the cleaned and enriched table is written once as Parquet to the shared
   working folder, which cuts the lineage: every later table reads that file,
   only the columns it needs, and a lost executor costs a retried task rather
   than a recomputation from the raw input;
4. the thirteen BI tables are written as headed CSV, each replacing earlier
   output of that name, several at a time. The seven grouped tables come from
   one grouping-sets aggregate, so they share a single pass over the data. The manifest counts the rows of
   the written summary files; the full table's count comes from its Parquet
   metadata, so it costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.columns import round_half_up

from cohortlens.operators import model as ml
from cohortlens.operators import profile as prof
from cohortlens.operators import screening, stats, summarize
from cohortlens.operators.clean import clean, imputation_means, typed_for_imputation
from cohortlens.operators.derive import enrich
from cohortlens.operators.reshape import join_null_safe, q
from cohortlens.sources.csv import parse_csv_lines, read_csv, write_csv
from cohortlens.sources.tables import join_path, new_run_dir
from cohortlens.study import HEART_STUDY, Study

MANIFEST_SCHEMA = "table_name string, row_count bigint"


def written_csv_rows(spark: SparkSession, path: str) -> int:
    """Data rows in the headed CSV folder ``path``, counted from the written files."""
    return read_csv(spark, path, multi_line=True).count()


def manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """One row per written table: name and data rows written."""
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)


def compute_means(raw: DataFrame, study: Study = HEART_STUDY) -> DataFrame:
    """The one-row table of rounded imputation means, over the raw table's converted measures."""
    return imputation_means(typed_for_imputation(raw, study), study.impute_columns, study.impute_scale)


def materialize_means(raw: DataFrame, folder: str, study: Study = HEART_STUDY) -> DataFrame:
    """Compute the imputation means once, write them to ``folder`` and read them back."""
    compute_means(raw, study).write.mode("overwrite").parquet(folder)
    return raw.sparkSession.read.parquet(folder)


def clean_job(raw: DataFrame, output: str, study: Study = HEART_STUDY) -> dict[str, str]:
    """Clean ``raw`` and write the cleaned table and the imputation means used.

    Returns the paths written: ``cleaned`` and ``imputation_means``.
    """
    means_path = join_path(output, "imputation_means")
    means = materialize_means(raw, means_path, study)
    cleaned_path = join_path(output, "cleaned")
    clean(raw, study, means=means).write.mode("overwrite").parquet(cleaned_path)
    return {"cleaned": cleaned_path, "imputation_means": means_path}


def enrich_job(raw: DataFrame, output: str, study: Study = HEART_STUDY) -> dict[str, str]:
    """Clean and enrich ``raw``; write the full transformed table (export 13) as Parquet."""
    means_path = join_path(output, "imputation_means")
    means = materialize_means(raw, means_path, study)
    path = join_path(output, study.export_names[12])
    enrich(clean(raw, study, means=means), study).write.mode("overwrite").parquet(path)
    return {study.export_names[12]: path, "imputation_means": means_path}


PROFILE_TABLES = ("table_shape", "missing_counts", "missing_percent", "numeric_summary", "top_values")


def profile_tables(raw: DataFrame, study: Study = HEART_STUDY) -> dict[str, DataFrame]:
    """The five profile tables of a raw table, by name."""
    return {
        "table_shape": prof.table_shape(raw),
        "missing_counts": prof.missing_counts(raw, ("", "NA")),
        "missing_percent": prof.missing_percent(raw, ("",)),
        "numeric_summary": prof.numeric_summary(raw),
        "top_values": prof.top_values(raw, study.profile_top_columns, 10),
    }


def raw_profile_job(raw: DataFrame, output: str, study: Study = HEART_STUDY) -> DataFrame:
    """Write the five profile tables as single headed CSV files; return the manifest."""
    counts = write_tables(profile_tables(raw, study), output, lambda name: True)
    return manifest(raw.sparkSession, counts)


def report_builders(study: Study = HEART_STUDY) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """How to build each of the thirteen BI tables from an enriched table, in export order."""
    s = study
    names = s.export_names
    return {
        names[0]: lambda e: summarize.descriptive_stats(e, s.measure_columns),
        names[1]: lambda e: summarize.frequencies(e, s.frequency_columns),
        names[2]: lambda e: stats.correlation_matrix(e, list(s.measure_columns) + [s.target_column], nulls="zero"),
        names[3]: lambda e: stats.target_correlations(e, s.measure_columns, s.target_column, nulls="zero"),
        names[4]: lambda e: stats.t_test(e, s.measure_columns, s.target_column, s.alpha),
        names[5]: lambda e: stats.chi_square(e, s.test_columns, s.target_column, s.alpha),
        names[6]: lambda e: summarize.group_summary(
            e, s.target_column, s.measure_columns, s.group_measure_names, s.group_labels
        ),
        names[7]: lambda e: summarize.outcome_rates(e, [s.age_band_column], s.target_column, s.score_column).orderBy(
            s.age_band_column
        ),
        names[8]: lambda e: summarize.outcome_rates(e, [s.sex_column], s.target_column, s.score_column),
        names[9]: lambda e: summarize.outcome_rates(e, [s.level_column], s.target_column, order=s.level_labels),
        names[10]: lambda e: summarize.group_means(e, [s.severity_column], s.measure_columns[:3], s.severity_measure_names),
        names[11]: lambda e: summarize.crosstab_rates(e, s.age_band_column, s.sex_column, s.target_column),
        names[12]: lambda e: e,
    }


def report_table(enriched: DataFrame, name: str, study: Study = HEART_STUDY) -> DataFrame:
    """One BI table, by export name, from an enriched table."""
    return report_builders(study)[name](enriched)


def report_tables(enriched: DataFrame, study: Study = HEART_STUDY) -> dict[str, DataFrame]:
    """The thirteen BI tables of an enriched table, keyed by export name, in export order."""
    return {name: build(enriched) for name, build in report_builders(study).items()}


def _grouping_id(keys: list[str], grouped: list[str]) -> int:
    """The ``grouping_id()`` of a grouping set: bit set for each key not grouped, first key highest."""
    n = len(keys)
    return sum((0 if k in grouped else 1) << (n - 1 - i) for i, k in enumerate(keys))


def grouped_report_tables(enriched: DataFrame, work: str, study: Study = HEART_STUDY) -> dict[str, DataFrame]:
    """Exports 02 and 07 to 12 from one grouping-sets aggregate over the enriched table.

    One scan computes counts, positives and means for every grouping the
    exports need (outcome, age band, sex, risk level, severity, age band x sex
    and each frequency column). The aggregated rows (a few per category value)
    are written to ``work`` and each export reads its grouping from there, so
    seven exports cost one pass over the data instead of seven.
    """
    s = study
    names = s.export_names
    y, score = s.target_column, s.score_column
    keys = list(dict.fromkeys([y, s.age_band_column, s.sex_column, s.level_column, s.severity_column, *s.frequency_columns]))
    sets = {
        "outcome": [y],
        "age": [s.age_band_column],
        "level": [s.level_column],
        "severity": [s.severity_column],
        "age_sex": [s.age_band_column, s.sex_column],
        **{f"freq:{c}": [c] for c in s.frequency_columns},
    }
    if s.sex_column not in s.frequency_columns:
        sets["sex"] = [s.sex_column]
    measures = list(s.measure_columns)
    agg = enriched.groupingSets([[q(k) for k in g] for g in sets.values()], *[q(k) for k in keys]).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(q(y)).cast("bigint").alias("_pos"),
        F.avg(q(y)).alias("_rate"),
        F.avg(q(score)).alias("_score"),
        *[F.avg(q(m)).alias(f"_m{i}") for i, m in enumerate(measures)],
    )
    path = join_path(work, "grouped_summary")
    agg.write.mode("overwrite").parquet(path)
    summary = enriched.sparkSession.read.parquet(path)

    def part(name: str) -> DataFrame:
        return summary.where(F.col("_gid") == _grouping_id(keys, sets[name]))

    rate = round_half_up(F.col("_rate") * 100.0, 2)
    avg_score = round_half_up(F.col("_score"), 2)
    sex_set = "sex" if "sex" in sets else f"freq:{s.sex_column}"

    def rates(name: str, key: str) -> DataFrame:
        return part(name).select(
            q(key),
            F.col("_n").alias("total_count"),
            F.col("_pos").alias("disease_count"),
            rate.alias("disease_rate_pct"),
            avg_score.alias("avg_risk_score"),
        )

    freq = None
    for c in s.frequency_columns:
        one = part(f"freq:{c}").select(
            F.lit(c).alias("variable"), q(c).cast("string").alias("category"), F.col("_n").alias("count")
        )
        freq = one if freq is None else freq.unionByName(one)
    total = F.sum("count").over(Window.partitionBy("variable"))
    frequencies = freq.select("variable", "category", "count", round_half_up(F.col("count") * 100.0 / total, 2).alias("percentage"))

    group = part("outcome").select(
        q(y),
        F.col("_n").alias("count"),
        *[round_half_up(F.col(f"_m{i}"), 2).alias(n) for i, n in enumerate(s.group_measure_names)],
    ).withColumn("group", F.when(q(y) == 0, F.lit(s.group_labels[0])).otherwise(F.lit(s.group_labels[1])))
    level_rank = F.array_position(F.array(*[F.lit(v) for v in s.level_labels]), q(s.level_column))
    return {
        names[1]: frequencies,
        names[6]: group,
        names[7]: rates("age", s.age_band_column).orderBy(s.age_band_column),
        names[8]: rates(sex_set, s.sex_column),
        names[9]: rates("level", s.level_column).drop("avg_risk_score").orderBy(level_rank),
        names[10]: part("severity").select(
            q(s.severity_column),
            F.col("_n").alias("count"),
            *[round_half_up(F.col(f"_m{i}"), 2).alias(n) for i, n in enumerate(s.severity_measure_names)],
        ),
        names[11]: part("age_sex")
        .select(q(s.age_band_column), q(s.sex_column), F.col("_n").alias("count"), rate.alias("disease_rate_pct"))
        .orderBy(q(s.age_band_column), q(s.sex_column)),
    }


def report_tables_one_pass(enriched: DataFrame, work: str, study: Study = HEART_STUDY) -> dict[str, DataFrame]:
    """All thirteen BI tables, the grouped ones served by one aggregate pass."""
    tables = report_tables(enriched, study)
    tables.update(grouped_report_tables(enriched, work, study))
    return {name: tables[name] for name in study.export_names}


def write_tables(
    tables: dict[str, DataFrame],
    output: str,
    single_file: Callable[[str], bool],
    parallel: int = 4,
    known_rows: dict[str, int] | None = None,
) -> list[tuple[str, int]]:
    """Write each table as headed CSV under ``output/<name>``; return (name, rows) in input order.

    The tables are independent, small jobs, so up to ``parallel`` run at once
    from driver threads and share the executors instead of queueing one by one.
    Rows are counted from the written files, except for tables whose count is
    already known from ``known_rows`` (such as a large table counted from its
    Parquet metadata).
    """
    known_rows = known_rows or {}

    def one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, table = item
        path = join_path(output, name)
        write_csv(table, path, single_file=single_file(name))
        rows = known_rows[name] if name in known_rows else written_csv_rows(table.sparkSession, path)
        return name, rows

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, tables.items()))


def read_source(spark: SparkSession, source: str, source_format: str = "parquet", schema=None, multi_line: bool = False) -> DataFrame:
    """Read the raw table from Parquet, or from headed CSV (typed by ``schema`` when given)."""
    if source_format == "csv":
        return read_csv(spark, source, schema, multi_line)
    return spark.read.format(source_format).load(source)


def report_on(raw: DataFrame, output: str, study: Study = HEART_STUDY, work: str | None = None) -> tuple[list[tuple[str, int]], DataFrame]:
    """Profile ``raw``, clean it once, analyse it and export the thirteen BI tables under ``output``.

    Profile tables go to ``output/profile``. The enriched table is written once to
    the working folder ``work`` (a fresh folder under the shared checkpoint folder
    by default) and every export reads it. Returns the name and rows of each export,
    and the cleaned table.
    """
    spark = raw.sparkSession
    work = work or new_run_dir(spark, "cohort_report")
    full = study.export_names[12]

    def exports() -> tuple[list[tuple[str, int]], DataFrame]:
        paths = enrich_job(raw, work, study)
        enriched = spark.read.parquet(paths[full])
        counts = write_tables(
            report_tables_one_pass(enriched, work, study),
            output,
            lambda name: name != full,
            parallel=6,
            known_rows={full: enriched.count()},
        )
        return counts, enriched.select(*[q(c) for c in raw.columns])

    # Profiling and the exports read the raw table independently; running
    # them side by side keeps the executors busy with two job streams.
    with ThreadPoolExecutor(max_workers=2) as pool:
        profiling = pool.submit(raw_profile_job, raw, join_path(output, "profile"), study)
        done = pool.submit(exports).result()
        profiling.result()
    return done


def cohort_report(
    spark: SparkSession,
    source: str,
    output: str,
    study: Study = HEART_STUDY,
    source_format: str = "parquet",
    work: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """The whole report of a stored table; returns the manifest of the thirteen exports: name and data rows written.

    ``schema`` gives the types of a CSV source. Without it they are inferred, which reads the source once more.
    """
    counts, _ = report_on(read_source(spark, source, source_format, schema), output, study, work)
    return manifest(spark, counts)


def export_tables(tables: dict[str, DataFrame], root: str, single_file: Callable[[str], bool] = lambda name: True) -> DataFrame:
    """Write named tables as headed CSV under ``root``; return the manifest of rows written."""
    counts = write_tables(tables, root, single_file)
    return manifest(next(iter(tables.values())).sparkSession, counts)


def run(
    spark: SparkSession,
    source: str,
    output: str,
    study: Study = HEART_STUDY,
    source_format: str = "parquet",
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """The whole job from a stored table: profile, clean, analyse and export; returns the cleaned table."""
    return report_on(read_source(spark, source, source_format, schema, multi_line), output, study)[1]


def upload_report(lines: DataFrame, fields: Sequence[tuple[str, str]], output: str, study: Study = HEART_STUDY) -> DataFrame:
    """The whole job from uploaded CSV files held one line per row; returns the cleaned table.

    ``fields`` is the schema of the files. Lines that don't keep to it are written to
    ``output/quarantine`` with a reason, and change nothing else.
    """
    spark = lines.sparkSession
    accepted, quarantined = parse_csv_lines(lines, fields, work=join_path(new_run_dir(spark, "upload_report"), "parsed"))
    quarantined.write.mode("overwrite").parquet(join_path(output, "quarantine"))
    return report_on(accepted, output, study)[1]


# --- The risk model -------------------------------------------------------------------------


def fit_risk_model(raw: DataFrame, folder: str, study: Study = HEART_STUDY, keep: Sequence[str] = ()) -> DataFrame:
    """Fit the disease-risk model to ``raw`` and save it in ``folder`` with the imputation means that go with it.

    Returns every row's id, outcome, score, ``keep`` columns and ``probability``. The
    model inputs are written once; fitting and scoring both read that file instead
    of computing the cleaned, enriched cohort again.
    """
    means = materialize_means(raw, join_path(folder, "imputation_means"), study)
    features = ml.risk_features(study)
    kept = [study.record_id_column, study.target_column, study.score_column, *keep]
    enriched = enrich(clean(raw, study, means=means), study)
    inputs = join_path(folder, "inputs")
    enriched.select(*[q(c) for c in kept], *[e.alias(n) for n, e in features.items()]).write.mode("overwrite").parquet(inputs)
    table = raw.sparkSession.read.parquet(inputs)
    columns = {n: q(n) for n in features}
    model = ml.fit_logistic(table, columns, study.target_column)
    ml.save_model(model, join_path(folder, "model"))
    return ml.score_probability(model, table, columns, kept)


def score_records(records: DataFrame, folder: str, keep: Sequence[str], study: Study = HEART_STUDY) -> DataFrame:
    """The columns ``keep`` and the disease probability of new raw records, by the model saved in ``folder``.

    Nothing is refitted: gaps take the imputation means saved with the model, so a
    record's probability doesn't depend on what else arrives with it.
    """
    means = records.sparkSession.read.parquet(join_path(folder, "imputation_means"))
    model = PipelineModel.load(join_path(folder, "model"))
    return ml.score_probability(model, clean(records, study, means=means), ml.risk_features(study), keep)


def validate_by_group(inputs: DataFrame, group: str, work: str, study: Study = HEART_STUDY) -> DataFrame:
    """How well the risk model does in each group when fitted to all the others, next to the risk score.

    ``inputs`` has the group, outcome, score and model inputs. One model is fitted for each
    group, so their number must be small. Probability and its AUC are null where the
    others have no rows or one outcome only; an AUC also where the group has one.
    """
    spark, y = inputs.sparkSession, study.target_column
    columns = {n: q(n) for n in ml.risk_features(study)}
    sizes = inputs.groupBy(q(group)).agg(F.count(F.lit(1)).alias("total_count"), F.count_if(q(y) == 1).alias("disease_count"))
    groups = sizes.collect()
    rows, cases = sum(r["total_count"] for r in groups), sum(r["disease_count"] for r in groups)
    scored = None
    for r in groups:
        own = q(group).eqNullSafe(F.lit(r[group]))
        kept, others = [group, y, study.score_column], rows - r["total_count"]
        if 0 < cases - r["disease_count"] < others:
            part = ml.score_probability(ml.fit_logistic(inputs.where(~own), columns, y), inputs.where(own), columns, kept)
        else:
            part = inputs.where(own).select(*map(q, kept), F.lit(None).cast("double").alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        scored = inputs.select(*map(q, (group, y, study.score_column)), F.lit(None).cast("double").alias("probability"))
    path = join_path(work, "scored")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    out = scored.groupBy(q(group)).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(q(y) == 1).alias("disease_count"), F.avg("probability").alias("mean_probability")
    )
    for name, score in (("model_auc", "probability"), ("score_auc", study.score_column)):
        area = screening.auc_by_group(scored, group, score, y, join_path(work, name)).withColumnRenamed("auc", name)
        out = join_null_safe(out, area, [group], "left")
    return out
