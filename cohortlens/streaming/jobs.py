"""Structured Streaming jobs over arriving exam records and record changes.

Sources are file streams: new Parquet files landing in a folder, optionally
filtered by a name pattern. Every job keeps its progress in a checkpoint below
the shared checkpoint folder, so a stopped or failed job resumes where it left
off. Exactly-once results come from one of three mechanisms:

* the file sink's own commit log (landing tables);
* stateful aggregation in the state store, with the small complete result
  rewritten after each batch (running summaries);
* a batch commit log for ``foreachBatch`` sinks: each batch writes a fresh
  folder and then records ``(batch id, folder)``; a replayed batch that is
  already committed is skipped, and readers only see committed folders.

The ``(spark, root)`` functions run a job until everything available has been
processed (``availableNow``) and return the final result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.columns import normalize_key, round_half_up, utc_date
from cohortlens.operators import clean as cl
from cohortlens.operators import records
from cohortlens.operators.derive import enrich
from cohortlens.plans import jobs
from cohortlens.sources.csv import read_csv
from cohortlens.sources.tables import is_folder, join_path, new_run_dir, path_exists, read_table, table_path
from cohortlens.study import HEART_STUDY, Study

S = HEART_STUDY
MICROS_PER_DAY = 86_400_000_000


# --- Sources and commit logs ----------------------------------------------------------


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``pattern``), as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of folder ``root`` read as a stream, with the schema it is stored with.

    The table may be one file or a folder of part files. One without any file
    is an error, not an empty stream.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return file_stream(spark, path, schema, files_per_batch=files_per_batch)
    return file_stream(spark, root, schema, f"{name}.parquet", files_per_batch)


class CommitLog:
    """Which folder holds the committed output of each micro-batch.

    ``run_once(batch_id, write)`` calls ``write(folder)`` with a fresh folder
    unless the batch is already committed, then appends the commit. Replays of
    a committed batch (after a restart) are skipped, so each batch takes
    effect once; folders of failed attempts are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = join_path(self.root, "_commits")

    def committed(self) -> DataFrame:
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], "batch_id bigint, folder string")
        log = self.spark.read.parquet(self.log)
        return log.groupBy("batch_id").agg(F.min("folder").alias("folder"))

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def latest(self) -> Row | None:
        """The last committed batch: ``batch_id`` and ``folder``."""
        return self.committed().orderBy(F.col("batch_id").desc()).first()

    def folders(self) -> list[str]:
        return [r["folder"] for r in self.committed().orderBy("batch_id").collect()]

    def run_once(self, batch_id: int, write: Callable[[str], None]) -> None:
        if self.is_committed(batch_id):
            return
        folder = join_path(self.root, f"batch_{batch_id}_{uuid.uuid4().hex}")
        write(folder)
        self.spark.createDataFrame([(int(batch_id), folder)], "batch_id bigint, folder string").write.mode(
            "append"
        ).parquet(self.log)


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- Landing: append-only, re-sends dropped ------------------------------------------------


def land_records(stream: DataFrame, landing: str, checkpoint: str):
    """Append arriving rows to ``landing``, dropping rows equal to one already landed.

    Equality is over every column, nulls equal. The state store keeps a 128-bit
    fingerprint of every distinct row seen (two independent 64-bit hashes), not
    the rows themselves; the Parquet file sink commits each batch exactly once.
    """
    cols = stream.columns
    keyed = stream.withColumns(
        {"_fp_a": records.row_fingerprint(cols), "_fp_b": records.row_fingerprint(cols[::-1], "b")}
    )
    deduped = keyed.dropDuplicates(["_fp_a", "_fp_b"]).drop("_fp_a", "_fp_b")
    return (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(landing)
    )


def cohort_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "cohort_stream_ingest")
    landing = join_path(run, "landing")
    _run_available(land_records(table_stream(spark, root, "cohort_records"), landing, join_path(run, "_checkpoint")))
    return spark.read.parquet(landing)


# --- Running aggregates -------------------------------------------------------------------


def row_cleaned(df: DataFrame, study: Study = S) -> DataFrame:
    """Cleaning that needs no other row: flags, measures and categories, no imputation."""
    return (
        df.transform(cl.parse_booleans, study.flag_columns)
        .transform(cl.zero_as_null, study.zero_missing_columns)
        .transform(cl.cast_numeric, study.zero_valid_columns)
        .transform(cl.trim_categories, study.category_columns)
    )


def _complete_to_folder(agg: DataFrame, result: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame]):
    """Keep the complete aggregate in the state store; rewrite the result after each batch.

    Each partition of the state writes its own file. Merging them without a
    shuffle would put the whole aggregation into one task.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result)

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def risk_by_age_group_stream(stream: DataFrame, result: str, checkpoint: str, study: Study = S):
    """Running rows, cases, rate and mean risk score per age band, from row-level cleaning."""
    scored = enrich(row_cleaned(stream, study), study)
    agg = scored.groupBy(study.age_band_column).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(study.target_column).cast("bigint").alias("disease_count"),
        F.sum(study.score_column).cast("bigint").alias("_score_sum"),
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.select(
            study.age_band_column,
            "total_count",
            "disease_count",
            round_half_up(F.col("disease_count") * 100.0 / F.col("total_count"), 2).alias("disease_rate_pct"),
            round_half_up(F.col("_score_sum") / F.col("total_count"), 2).alias("avg_risk_score"),
        )

    return _complete_to_folder(agg, result, checkpoint, finish)


def stream_risk_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_risk_by_age_group")
    result = join_path(run, "result")
    stream = table_stream(spark, root, "cohort_records")
    _run_available(risk_by_age_group_stream(stream, result, join_path(run, "_checkpoint")))
    return spark.read.parquet(result)


def site_daily_intake_stream(stream: DataFrame, result: str, checkpoint: str, study: Study = S):
    """Running on-time and late row counts per site and UTC exam day.

    Late rows are counted, never dropped, so no watermark discards them; the
    state holds one small row per (site, day), bounded by sites x calendar days.
    """
    delay = F.unix_micros(F.col(study.arrival_time_column)) - F.unix_micros(F.col(study.exam_time_column))
    late = delay > int(study.late_after_days * MICROS_PER_DAY)
    agg = (
        stream.select(
            normalize_key(F.col(study.site_column)).alias("site"),
            utc_date(F.col(study.exam_time_column)).alias("exam_date"),
            late.alias("_late"),
        )
        .groupBy("site", "exam_date")
        .agg(F.count_if(~F.col("_late")).alias("on_time_rows"), F.count_if(F.col("_late")).alias("late_rows"))
    )
    return _complete_to_folder(agg, result, checkpoint, lambda b: b)


def stream_site_daily_intake(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_site_daily_intake")
    result = join_path(run, "result")
    stream = table_stream(spark, root, "cohort_records")
    _run_available(site_daily_intake_stream(stream, result, join_path(run, "_checkpoint")))
    return spark.read.parquet(result)


# --- Change feed applied continuously -------------------------------------------------------

IMAGE_COLUMNS = (
    "id", "patient_id", "age", "sex", "dataset", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalch", "exang", "oldpeak", "slope", "ca", "thal", "num", "exam_ts", "comment",
)


#: Batches of changes that are kept beside the record state before they are merged into it.
MERGED_AFTER = 50


class RecordStore:
    """The record state as a written table and the newest changes since, which are merged when it is read.

    A batch writes only its own changes, so its cost follows the batch and not the
    state. After ``merged_after`` batches the state is written anew with their
    changes in it. As the newest change of a record counts whatever the order,
    a failure between those two steps loses and repeats nothing.
    """

    def __init__(self, spark: SparkSession, initial_state: str, root: str, merged_after: int = MERGED_AFTER):
        self.spark, self.initial_state, self.merged_after = spark, initial_state, merged_after
        self.changes = CommitLog(spark, join_path(root, "changes"))
        self.states = CommitLog(spark, join_path(root, "states"))

    def _parts(self) -> tuple[str, list[str], int | None]:
        """The last written state, the folders of changes since, and the last batch among those."""
        state = self.states.latest()
        since = self.changes.committed()
        if state:
            since = since.where(F.col("batch_id") > state["batch_id"])
        rows = since.orderBy("batch_id").collect()
        return state["folder"] if state else self.initial_state, [r["folder"] for r in rows], rows[-1]["batch_id"] if rows else None

    def _merged(self, state: str, changes: list[str]) -> DataFrame:
        table = self.spark.read.parquet(state)
        return records.apply_changes(table, self.spark.read.parquet(*changes), "id", IMAGE_COLUMNS) if changes else table

    def read(self) -> DataFrame:
        """The state after every committed batch, deleted records marked."""
        return self._merged(*self._parts()[:2])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the newest change of each record in ``batch``, once, and merge the changes when there are many batches."""
        newest = records.latest_changes(batch, "record_id", "change_id", "op")
        self.changes.run_once(batch_id, newest.write.parquet)
        state, changes, last = self._parts()
        if len(changes) >= self.merged_after:
            self.states.run_once(last, self._merged(state, changes).write.parquet)


def change_merge_stream(changes: DataFrame, store: RecordStore, checkpoint: str):
    """Apply arriving changes to the records of ``store``, each batch once.

    The newest change per record by change id counts and older ones are
    ignored, so the final table does not depend on batch boundaries.
    """
    return (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(store.add)
        .trigger(availableNow=True)
        .start()
    )


def stream_change_merge(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_change_merge")
    initial = join_path(run, "initial_state")
    latest = records.latest_per_key(read_table(spark, root, "cohort_records"), "id", S.arrival_time_column)
    records.record_state(latest, IMAGE_COLUMNS, "id", S.arrival_time_column).write.parquet(initial)
    store = RecordStore(spark, initial, join_path(run, "state"))
    _run_available(change_merge_stream(table_stream(spark, root, "record_changes"), store, join_path(run, "_checkpoint")))
    return records.current_records(store.read())


# --- The cohort report kept current ----------------------------------------------------------


def cohort_report_stream(
    stream: DataFrame, landing_root: str, output: str, checkpoint: str, study: Study = S, counts: dict | None = None
):
    """Land each batch of raw rows once, then rewrite the twelve summary exports over all rows.

    The imputation means are global, so after each batch the exports are
    recomputed over every landed row: the cleaned, enriched table is written
    once per batch and the twelve exports read it. ``counts``, when given,
    receives the rows written per export by the latest batch.
    """
    spark = stream.sparkSession
    log = CommitLog(spark, landing_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.run_once(batch_id, lambda folder: batch.write.parquet(folder))
        work = join_path(landing_root, "_work", f"{batch_id}_{uuid.uuid4().hex}")
        written = write_report(spark, log.folders(), output, work, study)
        if counts is not None:
            counts.clear()
            counts.update(written)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def write_report(spark: SparkSession, folders: list[str], output: str, work: str, study: Study = S) -> dict[str, int]:
    """Write exports 01 to 12 over the rows in ``folders``; return rows written per export."""
    if not folders:
        return {}
    paths = jobs.enrich_job(spark.read.parquet(*folders), work, study)
    enriched = spark.read.parquet(paths[study.export_names[12]])
    tables = jobs.report_tables_one_pass(enriched, work, study)
    tables = {name: tables[name] for name in study.export_names[:12]}
    return dict(jobs.write_tables(tables, output, lambda name: True))


def stream_cohort_report(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_cohort_report")
    output = join_path(run, "exports")
    landing = join_path(run, "landing")
    stream = table_stream(spark, root, "cohort_records")
    written: dict[str, int] = {}
    _run_available(cohort_report_stream(stream, landing, output, join_path(run, "_checkpoint"), S, written))
    names = S.export_names[:12]
    if not written:
        written = {name: read_csv(spark, join_path(output, name)).count() for name in names}
    return jobs.manifest(spark, [(name, written[name]) for name in names])
