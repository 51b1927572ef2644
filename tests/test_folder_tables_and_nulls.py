"""Tables stored as folders of part files, rows that differ in the place of a null, and statistics of very large counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import t_two_sided_p
from cohortlens.operators import records, screening
from cohortlens.sources.csv import read_csv, write_csv
from cohortlens.streaming import jobs
from table_folders import data_dir


def test_streams_read_tables_stored_as_folders(spark, scratch):
    root = data_dir("sf0.001")
    for name in ("cohort_records", "record_changes"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.cohort_stream_ingest, jobs.stream_risk_by_age_group, jobs.stream_change_merge):
        from_file, from_folder = job(spark, root), job(spark, scratch)
        assert from_folder.count() > 0
        assert from_folder.exceptAll(from_file).isEmpty() and from_file.exceptAll(from_folder).isEmpty()


def test_rows_that_differ_in_the_place_of_a_null_both_land(spark, scratch):
    rows = spark.createDataFrame([(1, None, "flat"), (1, "flat", None), (1, "flat", None)], "id int, slope string, thal string")
    rows.write.parquet(f"{scratch}/rows.parquet")
    jobs.land_records(jobs.table_stream(spark, scratch, "rows"), f"{scratch}/landed", f"{scratch}/progress").awaitTermination()
    assert spark.read.parquet(f"{scratch}/landed").count() == 2
    assert rows.select(records.row_fingerprint(rows.columns)).distinct().count() == 2


@pytest.mark.parametrize("dof", [1e6, 9.9e6, 1e7, 1e11, 1e12])
def test_t_tail_at_many_degrees_of_freedom(spark, dof):
    p = spark.range(1).select(t_two_sided_p(F.lit(2.0), F.lit(dof))).first()[0]
    assert abs(p - 0.0455003) < 5e-7


def test_auc_of_counts_beyond_a_long_product(spark, monkeypatch):
    counts = spark.createDataFrame([(0, 0, 20_000_000_000), (1, 20_000_000_000, 0)], "score int, positives long, negatives long")
    monkeypatch.setattr(screening, "score_counts", lambda df, score, target: counts)
    assert screening.auc(counts, "score", "target").first()["auc"] == 1.0


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "a")], "id int, sex string")
    write_csv(rows, f"{scratch}/rows")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/rows", rows.schema).collect())) == [(1, ""), (2, None), (3, "a")]
