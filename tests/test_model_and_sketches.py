"""The risk model's acceptance properties, approximate sketches against exact answers, and CSV round trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortlens.operators import model as ml
from cohortlens.operators import screening
from cohortlens.plans import jobs, queries
from cohortlens.sources.csv import read_csv, write_csv
from cohortlens.study import HEART_STUDY as S
from table_folders import data_dir


@pytest.fixture(scope="module")
def enriched(spark):
    return queries.enriched_records(spark, data_dir("sf0.01")).cache()


def test_model_acceptance(spark, enriched, scratch):
    feats = ml.risk_features(S)
    model = ml.fit_logistic(enriched, feats, S.target_column)
    scored = ml.score_probability(model, enriched, feats, ["id", S.target_column, S.score_column]).cache()
    mean_p, share = scored.agg(F.avg("probability"), F.avg(S.target_column)).first()
    assert abs(mean_p - share) <= 0.005
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc_model = screening.auc(scored, "probability", S.target_column).first()["auc"]
    auc_score = screening.auc(scored, S.score_column, S.target_column).first()["auc"]
    assert auc_model >= auc_score
    path = os.path.join(scratch, "model")
    ml.save_model(model, path)
    # Record ids repeat across deliveries, so rows are matched on the id and every model input.
    inputs = enriched.select("id", *[e.alias(n) for n, e in feats.items()]).distinct()
    inputs = inputs.withColumn("row_key", F.xxhash64(*inputs.columns))
    cols = {n: F.col(n) for n in feats}
    keep = ["id", "row_key"]
    again = ml.score_probability(PipelineModel.load(path), inputs, cols, keep)
    refit = ml.score_probability(ml.fit_logistic(enriched, feats, S.target_column), inputs, cols, keep)
    joined = again.withColumnRenamed("probability", "a").join(refit.withColumnRenamed("probability", "b"), keep)
    assert joined.count() == inputs.count()
    worst = joined.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst <= 0.01


def test_auc_matches_pairwise_definition(spark):
    rows = [(s, y) for s, y in [(0, 0), (1, 0), (1, 1), (2, 1), (2, 0), (3, 1), (1, 1), (0, 0)]]
    df = spark.createDataFrame(rows, "s int, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    row = screening.auc(df, "s", "y").first()
    assert (row["positives"], row["negatives"]) == (len(pos), len(neg))
    assert row["auc"] == round(wins / (len(pos) * len(neg)), 6)


def test_roc_table_counts(spark, enriched):
    roc = {r["threshold"]: r for r in screening.roc_table(enriched, S.score_column, S.target_column, range(11)).collect()}
    rows = enriched.select(S.score_column, S.target_column).collect()
    for t in (0, 3, 10):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        tn = sum(1 for s, y in rows if s < t and y == 0)
        assert (roc[t]["true_pos"], roc[t]["true_neg"]) == (tp, tn)
    assert roc[0]["sensitivity"] == 1.0 and roc[10]["sensitivity"] == 0.0


def test_quantiles_within_rank_error(spark, enriched):
    got = {r["variable"]: r for r in screening.approx_quantiles(enriched, S.measure_columns).collect()}
    for c in S.measure_columns:
        values = sorted(v[0] for v in enriched.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {values[r - 1] for r in range(1, n + 1) if abs(r - target) <= 0.01 * n}
            assert got[c][name] in allowed, (c, name)


def test_distinct_patients_within_five_percent(spark):
    raw = queries.approx_distinct_patients_by_site(spark, data_dir("sf0.01"))
    exact = {
        r["site"]: r["n"]
        for r in queries._with_site(queries.raw_records(spark, data_dir("sf0.01")))
        .groupBy("site")
        .agg(F.count_distinct("patient_id").alias("n"))
        .collect()
    }
    for r in raw.collect():
        assert abs(r["patients"] - exact[r["site"]]) <= 0.05 * exact[r["site"]]
        assert r["patients"] <= r["rows"]


def test_histogram_bins_cover_all_values(spark, enriched):
    hist = screening.histogram(enriched, S.measure_columns, 10)
    per_var = {r["variable"]: r["n"] for r in hist.groupBy("variable").agg(F.sum("rows").alias("n")).collect()}
    for c in S.measure_columns:
        assert per_var[c] == enriched.where(F.col(c).isNotNull()).count()
    assert hist.groupBy("variable").count().where("count != 10").count() == 0


def test_constant_histogram_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = screening.histogram(df, ["x"], 10).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["rows"]) for r in rows] == [(1, 3.0, 3.0, 2)]


def test_csv_round_trip_and_overwrite(spark, enriched, scratch):
    folder = os.path.join(scratch, "export")
    table = jobs.report_table(enriched, "08_risk_by_age_group")
    write_csv(table, folder)
    write_csv(table, folder)
    data_files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(data_files) == 1
    back = read_csv(spark, folder, table.schema)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    full = os.path.join(scratch, "full")
    write_csv(enriched, full, single_file=False)
    again = read_csv(spark, full, enriched.schema, multi_line=True)
    # Timestamps keep microseconds and text keeps its spaces; empty text reads back as null.
    assert again.count() == enriched.count()
    assert again.select("id", "exam_ts", "loaded_at").exceptAll(enriched.select("id", "exam_ts", "loaded_at")).count() == 0
