"""Plan shape (one scan per summary, pruned columns, no Python) and algebraic properties."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators import clean as cl
from cohortlens.operators import profile, stats, summarize
from cohortlens.operators.derive import enrich
from cohortlens.plans import queries
from cohortlens.study import HEART_STUDY as S
from table_folders import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    return _plan(df).count("FileScan parquet")


def test_summaries_scan_once(spark, scratch):
    path = os.path.join(scratch, "enriched")
    queries.enriched_records(spark, data_dir("sf0.001")).write.parquet(path)
    e = spark.read.parquet(path)
    raw = queries.raw_records(spark, data_dir("sf0.001"))
    one_scan = {
        "missing_counts": profile.missing_counts(raw),
        "missing_percent": profile.missing_percent(raw),
        "numeric_summary": profile.numeric_summary(raw),
        "top_values": profile.top_values(raw, S.profile_top_columns),
        "descriptive_stats": summarize.descriptive_stats(e, S.measure_columns),
        "frequencies": summarize.frequencies(e, S.frequency_columns),
        "correlation_matrix": stats.correlation_matrix(e, list(S.measure_columns) + [S.target_column], "zero"),
        "target_correlations": stats.target_correlations(e, S.measure_columns, S.target_column),
        "t_test": stats.t_test(e, S.measure_columns, S.target_column),
        "contingency": stats.contingency(e, S.frequency_columns, S.target_column),
        "chi_square": stats.chi_square(e, S.frequency_columns, S.target_column),
        "cramers_v": stats.cramers_v(e, S.frequency_columns, S.target_column),
    }
    for name, df in one_scan.items():
        plan = _plan(df)
        assert plan.count("FileScan parquet") == 1, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark):
    df = queries.risk_by_age_group(spark, data_dir("sf0.001"))
    plan = _plan(df)
    for unused in ("comment", "patient_id", "loaded_at", "restecg"):
        assert unused not in plan.split("ReadSchema")[1].split("\n")[0], unused


def test_imputation_means_are_broadcast_once(spark):
    plan = _plan(queries.cleaned_records(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan and "BroadcastNestedLoopJoin" in plan


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 100)),
        st.sampled_from(["Male", "Female", " Male ", "male", None, ""]),
        st.one_of(st.none(), st.sampled_from(["0", "120", " 245", "NA", "abc", "300.5"])),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.floats(-3, 6, allow_nan=False).map(lambda v: round(v, 1))),
    ),
    min_size=0,
    max_size=25,
)
SCHEMA = "age int, sex string, chol string, num int, oldpeak double"


def _frame(spark, data, parts=1):
    df = spark.createDataFrame(data, SCHEMA)
    df = df.withColumns(
        {
            "cp": F.lit("asymptomatic"),
            "trestbps": F.lit(130),
            "thalch": F.lit(150),
            "fbs": F.lit("TRUE"),
            "exang": F.lit("false"),
            "restecg": F.lit("normal"),
            "slope": F.lit(None).cast("string"),
            "ca": F.lit(None).cast("int"),
            "thal": F.lit(""),
            "dataset": F.lit("site_a"),
        }
    )
    return df.repartition(parts) if parts > 1 else df


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_cleaning_keeps_every_row(spark, data):
    df = _frame(spark, data)
    out = cl.clean(df, S)
    assert out.count() == len(data)
    assert out.columns == df.columns


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_results_ignore_partitioning(spark, data):
    one = enrich(cl.clean(_frame(spark, data), S), S)
    many = enrich(cl.clean(_frame(spark, data, parts=3), S), S)
    for build in (
        lambda e: summarize.outcome_rates(e, ["age_group"], S.target_column, S.score_column),
        lambda e: stats.t_test(e, ["age", "chol"], S.target_column),
        lambda e: stats.correlation_matrix(e, ["age", "chol", "oldpeak"], "pairwise"),
    ):
        a, b = build(one), build(many)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_matrix_symmetric_and_t_flips(spark, data):
    e = enrich(cl.clean(_frame(spark, data), S), S)
    cols = ["age", "chol", "oldpeak"]
    m = {r["variable"]: r for r in stats.correlation_matrix(e, cols, "pairwise").collect()}
    for a in cols:
        for b in cols:
            assert m[a][b] == m[b][a]
    flipped = e.withColumn(S.target_column, 1 - F.col(S.target_column))
    t1 = {r["variable"]: r["t_statistic"] for r in stats.t_test(e, cols, S.target_column).collect()}
    t2 = {r["variable"]: r["t_statistic"] for r in stats.t_test(flipped, cols, S.target_column).collect()}
    for c in cols:
        if t1[c] is None:
            assert t2[c] is None
        else:
            assert math.isclose(t1[c], -t2[c], abs_tol=1e-4)
