"""Known answers and degenerate inputs for the statistical operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import chi2_upper_tail, t_two_sided_p
from cohortlens.operators import stats


def _cells_frame(spark, table):
    rows = []
    for i, counts in enumerate(table):
        for outcome, n in enumerate(counts):
            rows += [(f"c{i}", outcome)] * n
    return spark.createDataFrame(rows, "category string, y int")


@pytest.mark.parametrize(
    "table, chi2, dof, p, v",
    [
        ([[10, 20], [30, 40]], 0.4464, 1, 0.504036, 0.0668),
        ([[5, 5], [5, 6]], 0.0, 1, 1.0, 0.0),
        ([[10, 0], [5, 5], [0, 10]], 20.0, 2, 0.000045, 0.8165),
    ],
)
def test_chi_square_known_answers(spark, table, chi2, dof, p, v):
    df = _cells_frame(spark, table)
    row = stats.chi_square(df, ["category"], "y").first()
    assert (row["chi2_statistic"], row["degrees_of_freedom"], row["p_value"], row["cramers_v"]) == (chi2, dof, p, v)


def test_t_test_signs_and_p(spark):
    rows = [(float(v), 0) for v in range(1, 6)] + [(float(v), 1) for v in range(3, 8)]
    df = spark.createDataFrame(rows, "x double, y int")
    row = stats.t_test(df, ["x"], "y").first()
    assert row["t_statistic"] == -2.0 and row["mean_difference"] == 2.0 and row["p_value"] == 0.080516


def test_tail_probabilities(spark):
    row = spark.range(1).select(
        t_two_sided_p(F.lit(1.0), F.lit(1.0)).alias("t"),
        chi2_upper_tail(F.lit(3.841458820694124), F.lit(1)).alias("c"),
        chi2_upper_tail(F.lit(5.0), F.lit(0)).alias("none"),
        t_two_sided_p(F.lit(None).cast("double"), F.lit(3.0)).alias("null_t"),
    ).first()
    assert math.isclose(row["t"], 0.5, abs_tol=1e-12)
    assert math.isclose(row["c"], 0.05, abs_tol=1e-12)
    assert row["none"] == 1.0 and row["null_t"] is None


def test_constant_measure_gives_null_statistics(spark):
    df = spark.createDataFrame([(5.0, i % 2, float(i)) for i in range(10)], "x double, y int, z double")
    corr = {r["variable"]: r for r in stats.correlation_matrix(df, ["x", "z"], nulls="zero").collect()}
    assert corr["x"]["x"] is None and corr["x"]["z"] is None and corr["z"]["z"] == 1.0
    t = stats.t_test(df, ["x"], "y").first()
    assert t["t_statistic"] is None and t["p_value"] is None and t["significant"] == "No"
    tc = stats.target_correlations(df, ["x"], "y").first()
    assert tc["correlation"] is None and tc["strength"] is None and tc["direction"] is None


def test_constant_decimal_across_partitions_stays_null(spark):
    df = spark.createDataFrame([(0.1, i % 2, float(i)) for i in range(33)], "x double, y int, z double").repartition(3)
    row = {r["variable"]: r for r in stats.correlation_matrix(df, ["x", "z"], nulls="pairwise").collect()}
    assert row["x"]["z"] is None


def test_one_outcome_only(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("b", 0, 2.0), ("a", 0, 3.0)], "c string, y int, x double")
    chi = stats.chi_square(df, ["c"], "y").first()
    assert (chi["chi2_statistic"], chi["degrees_of_freedom"], chi["p_value"], chi["cramers_v"]) == (0.0, 0, 1.0, 0.0)
    t = stats.t_test(df, ["x"], "y").first()
    assert t["t_statistic"] is None and t["significant"] == "No"


def test_empty_table(spark):
    df = spark.createDataFrame([], "c string, y int, x double")
    assert stats.chi_square(df, ["c"], "y").count() == 0
    desc = stats.t_test(df, ["x"], "y").first()
    assert desc["mean_no_disease"] is None and desc["t_statistic"] is None


def test_correlation_matches_spark_corr(spark):
    rows = [(float(i), float((i * 7) % 11), float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    ours = {r["variable"]: r for r in stats.correlation_matrix(df, ["a", "b", "c"], nulls="pairwise").collect()}
    ref = df.select(F.corr("a", "b"), F.corr("a", "c"), F.corr("b", "c")).first()
    assert ours["a"]["b"] == round(ref[0], 4) and ours["b"]["a"] == ours["a"]["b"]
    assert ours["a"]["c"] == round(ref[1], 4) and ours["b"]["c"] == round(ref[2], 4)


def test_grouped_tests_match_per_group_runs(spark):
    rows = [(g, i % 2, float(i * (g == "s1") + i % 5), "x" if i % 3 else "z") for g in ("s1", "s2", None) for i in range(30)]
    df = spark.createDataFrame(rows, "site string, y int, m double, c string")
    grouped = {(r["site"], r["variable"]): r for r in stats.grouped_t_test(df, "site", ["m"], "y").collect()}
    for site in ("s1", "s2", None):
        part = df.where(F.col("site").eqNullSafe(F.lit(site)))
        single = stats.t_test(part, ["m"], "y").first()
        assert grouped[(site, "m")]["t_statistic"] == single["t_statistic"]
    chi = {(r["site"], r["variable"]): r for r in stats.grouped_chi_square(df, "site", ["c"], "y").collect()}
    for site in ("s1", "s2", None):
        part = df.where(F.col("site").eqNullSafe(F.lit(site)))
        single = stats.chi_square(part, ["c"], "y").first()
        assert chi[(site, "c")]["chi2_statistic"] == single["chi2_statistic"]
        assert chi[(site, "c")]["p_value"] == single["p_value"]
