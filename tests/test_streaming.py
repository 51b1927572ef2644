"""Streaming jobs: results equal their batch versions however the stream is cut, across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import records
from cohortlens.operators.clean import clean
from cohortlens.operators.derive import enrich
from cohortlens.sources.csv import read_csv, write_csv
from cohortlens.plans import jobs, queries
from cohortlens.streaming import jobs as sj
from table_folders import data_dir


def _split_into_files(df, folder, name, parts, order, scratch):
    """Write ``df`` as ``parts`` Parquet files ``name``-NNN.parquet in ``folder``, in ``order`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        staged = os.path.join(scratch, f"{name}_{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(staged, part), os.path.join(folder, f"{name}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arrivals"))
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/cohort_records.parquet")
    _split_into_files(raw, folder, "cohort_records", 4, "loaded_at", str(tmp_path_factory.mktemp("staged")))
    return folder, raw


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_survives_restart(spark, arrivals, scratch):
    folder, raw = arrivals
    schema = raw.schema
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    first = sj.land_records(sj.file_stream(spark, folder, schema, "cohort_records-00[12].parquet", 1), landing, ck)
    first.awaitTermination()
    # Restart over the whole folder: the two files already landed are not read again.
    second = sj.land_records(sj.file_stream(spark, folder, schema, "cohort_records-*.parquet", 1), landing, ck)
    second.awaitTermination()
    assert _same(spark.read.parquet(landing), raw.distinct())


def test_running_age_groups_equal_batch(spark, arrivals, scratch):
    folder, raw = arrivals
    result = os.path.join(scratch, "result")
    stream = sj.file_stream(spark, folder, raw.schema, "cohort_records-*.parquet", 1)
    sj.risk_by_age_group_stream(stream, result, os.path.join(scratch, "ck")).awaitTermination()
    got = {r["age_group"]: tuple(r) for r in spark.read.parquet(result).collect()}
    batch = enrich(sj.row_cleaned(raw))
    want = {
        r["age_group"]: (r["age_group"], r["n"], r["d"], round(r["d"] * 100.0 / r["n"] + 1e-12, 2), round(r["s"] / r["n"] + 1e-12, 2))
        for r in batch.groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("has_heart_disease").alias("d"), F.sum("risk_score").alias("s"))
        .collect()
    }
    assert got == want


def test_site_daily_intake_counts_late_rows(spark, arrivals, scratch):
    folder, raw = arrivals
    result = os.path.join(scratch, "result")
    stream = sj.file_stream(spark, folder, raw.schema, "cohort_records-*.parquet", 2)
    sj.site_daily_intake_stream(stream, result, os.path.join(scratch, "ck")).awaitTermination()
    out = spark.read.parquet(result)
    totals = out.agg(F.sum("on_time_rows"), F.sum("late_rows")).first()
    assert totals[0] + totals[1] == raw.count()
    assert out.groupBy("site", "exam_date").count().where("count > 1").count() == 0
    assert len(out.inputFiles()) > 1  # no single task holds the whole state


@pytest.mark.parametrize("merged_after", [2, 50])
def test_change_merge_stream_equals_batch(spark, scratch, merged_after):
    root = data_dir("sf0.01")
    changes = spark.read.parquet(f"{root}/record_changes.parquet")
    folder = os.path.join(scratch, "changes")
    os.makedirs(folder)
    _split_into_files(changes, folder, "record_changes", 3, "change_id", os.path.join(scratch, "staged"))
    initial = os.path.join(scratch, "initial")
    latest = queries.latest_records(spark, root)
    records.record_state(latest, queries.IMAGE_COLUMNS, "id", "loaded_at").write.parquet(initial)
    ck = os.path.join(scratch, "ck")
    store = lambda: sj.RecordStore(spark, initial, os.path.join(scratch, "state"), merged_after)
    stream = sj.file_stream(spark, folder, changes.schema, "record_changes-001.parquet", 1)
    sj.change_merge_stream(stream, store(), ck).awaitTermination()
    # Restart with the whole folder; the first file's batch is not applied again.
    stream = sj.file_stream(spark, folder, changes.schema, "record_changes-*.parquet", 1)
    sj.change_merge_stream(stream, store(), ck).awaitTermination()
    want = records.current_records(queries.merged_state(spark, root))
    assert _same(records.current_records(store().read()), want)
    assert store().states.committed().count() == (1 if merged_after == 2 else 0)
    # A batch that comes again after a failure changes nothing.
    store().add(changes.limit(5), 0)
    assert store().changes.committed().count() == 3


def test_stream_report_equals_batch_report(spark, arrivals, scratch):
    folder, raw = arrivals
    out = os.path.join(scratch, "exports")
    stream = sj.file_stream(spark, folder, raw.schema, "cohort_records-*.parquet", 2)
    written = {}
    sj.cohort_report_stream(stream, os.path.join(scratch, "landing"), out, os.path.join(scratch, "ck"), counts=written).awaitTermination()
    enriched = enrich(clean(raw))
    for name in list(written)[:12]:
        table = jobs.report_table(enriched, name)
        # Both sides go through the CSV sink, where empty text reads back as null.
        batch_path = os.path.join(scratch, "batch", name)
        write_csv(table, batch_path)
        want = read_csv(spark, batch_path, table.schema)
        got = read_csv(spark, os.path.join(out, name), table.schema)
        assert _same(got, want), name
        assert written[name] == table.count()
