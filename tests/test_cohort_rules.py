"""Cleaning, derivation and analysis on twelve hand-built boundary rows.

The rows are made up for the test: each exercises a threshold, a band edge, a
dirty value or a null that the cohort rules treat specially.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import clean as cl
from cohortlens.operators import stats, summarize
from cohortlens.operators.derive import enrich
from cohortlens.plans import jobs
from cohortlens.sources.csv import read_csv
from cohortlens.study import HEART_STUDY as S

BOUNDARY_CSV = """id,age,sex,dataset,cp,trestbps,chol,fbs,restecg,thalch,exang,oldpeak,slope,ca,thal,num
1,39,Female,site_a,non-anginal,120,200,FALSE,normal,170,FALSE,0,upsloping,0,normal,0
2,40,Male,site_a,atypical angina,139,239,false,normal,160,FALSE,1.9,flat,0,normal,0
3,49," Male ",site_b,asymptomatic,0,0,,normal,0,,,,,,1
4,50,Female,site_b,typical angina,140,240,TRUE,lv hypertrophy,150,TRUE,-0.5,flat,1,fixed defect,0
5,54,Male,site_c,asymptomatic,130,NA,yes,,140,true,2,downsloping,,reversable defect,2
6,55,Male,site_c,asymptomatic,150,260,TRUE,st-t abnormality,110,TRUE,2.5,flat,3,reversable defect,3
7,59,Female,site_d,non-anginal,,220,FALSE,normal,155,FALSE,0.5,"  ",0,normal,0
8,60,Male,site_d,asymptomatic,160,300,FALSE,lv hypertrophy,100,TRUE,3,flat,2,fixed defect,4
9,69,Female,site_a,asymptomatic,145,250,FALSE,normal,120,TRUE,1,flat,1,normal,1
10,70,Male,site_b,non-anginal,125,210,FALSE,normal,145,FALSE,0,upsloping,0,normal,0
11,,Male,site_c,atypical angina,135,230,FALSE,normal,150,FALSE,0.2,upsloping,0,normal,
12,45,,site_d,asymptomatic,110,190,FALSE,normal,165,FALSE,0,upsloping,0,normal,0
"""

# id: (has_heart_disease, age_group, risk_score, risk_level, severity)
EXPECTED_DERIVED = {
    1: (0, "Under 40", 0, "Low", "None"),
    2: (0, "40-49", 1, "Low", "None"),
    3: (1, "40-49", 3, "Medium", "Mild"),
    4: (0, "50-59", 4, "Medium", "None"),
    5: (1, "50-59", 5, "High", "Moderate"),
    6: (1, "50-59", 9, "High", "Severe"),
    7: (0, "50-59", 1, "Low", "None"),
    8: (1, "60-69", 8, "High", "Severe"),
    9: (1, "60-69", 6, "High", "Mild"),
    10: (0, "70+", 2, "Low", "None"),
    11: (0, "70+", 1, "Low", "Severe"),
    12: (0, "40-49", 2, "Low", "None"),
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("boundary")
    path = os.path.join(folder, "cohort.csv")
    with open(path, "w") as fh:
        fh.write(BOUNDARY_CSV)
    # The reader keeps outer spaces so that trimming is the cleaner's job.
    return read_csv(spark, path)


@pytest.fixture(scope="module")
def enriched(raw):
    return enrich(cl.clean(raw, S), S).cache()


def test_inferred_csv_types(raw):
    types = dict(raw.dtypes)
    assert types["chol"] == "string" and types["fbs"] == "string"
    assert types["age"] == "int" and types["oldpeak"] == "double"


def test_imputation_means(raw):
    row = jobs.compute_means(raw, S).first().asDict()
    assert row == {"trestbps": 135.4, "chol": 233.9, "thalch": 142.3, "oldpeak": 1.0}


def test_derived_columns(enriched):
    got = {
        r["id"]: (r["has_heart_disease"], r["age_group"], r["risk_score"], r["risk_level"], r["severity"])
        for r in enriched.collect()
    }
    assert got == EXPECTED_DERIVED


def test_cleaning_keeps_rows_columns_and_fills(raw, enriched):
    cleaned = cl.clean(raw, S)
    assert cleaned.columns == raw.columns
    rows = {r["id"]: r for r in cleaned.collect()}
    assert len(rows) == 12
    assert rows[3]["sex"] == "Male" and rows[3]["slope"] == "unknown" and rows[3]["thal"] == "unknown"
    assert rows[3]["ca"] == -1.0 and rows[3]["trestbps"] == 135.4 and rows[3]["chol"] == 233.9
    assert rows[5]["fbs"] is None and rows[5]["exang"] is True and rows[5]["chol"] == 233.9
    assert rows[7]["slope"] == "unknown" and rows[7]["trestbps"] == 135.4
    assert rows[11]["age"] is None and rows[11]["num"] is None


def test_missing_profile_tokens(raw):
    from cohortlens.operators import profile

    counts = {r["column_name"]: r["missing_count"] for r in profile.missing_counts(raw).collect()}
    pct = {r["column_name"]: r["missing_pct"] for r in profile.missing_percent(raw).collect()}
    assert counts["chol"] == 1 and pct["chol"] == 0.0
    assert counts["trestbps"] == 1 and pct["trestbps"] == 8.33


def test_descriptive_age(enriched):
    row = [r for r in summarize.descriptive_stats(enriched, S.measure_columns).collect() if r["variable"] == "age"][0]
    assert (row["mean"], row["std_dev"], row["variance"], row["min"], row["max"]) == (53.64, 10.41, 108.45, 39.0, 70.0)


def test_risk_by_age_group(enriched):
    got = [tuple(r) for r in jobs.report_table(enriched, "08_risk_by_age_group").collect()]
    assert got == [
        ("40-49", 3, 1, 33.33, 2.0),
        ("50-59", 4, 2, 50.0, 4.75),
        ("60-69", 2, 2, 100.0, 7.0),
        ("70+", 2, 0, 0.0, 1.5),
        ("Under 40", 1, 0, 0.0, 0.0),
    ]


def test_risk_level_distribution_order(enriched):
    got = [tuple(r) for r in jobs.report_table(enriched, "10_risk_level_distribution").collect()]
    assert got == [("Low", 6, 0, 0.0), ("Medium", 2, 1, 50.0), ("High", 4, 4, 100.0)]


def test_age_correlation_both_null_rules(enriched):
    zero = {r["variable"]: r for r in stats.target_correlations(enriched, ["age"], S.target_column, "zero").collect()}
    pair = {r["variable"]: r for r in stats.target_correlations(enriched, ["age"], S.target_column, "pairwise").collect()}
    assert zero["age"]["correlation"] == 0.3951
    assert pair["age"]["correlation"] == 0.346
    assert (zero["age"]["strength"], zero["age"]["direction"]) == ("Moderate", "Positive")


def test_age_t_test(enriched):
    row = stats.t_test(enriched, ["age"], S.target_column).first()
    assert (row["mean_no_disease"], row["mean_disease"], row["mean_difference"]) == (50.5, 57.4, 6.9)
    assert row["t_statistic"] == -1.1064 and row["p_value"] == 0.29726 and row["significant"] == "No"


def test_sex_chi_square_drops_null_category(enriched):
    cells = {
        (r["category"], r["has_heart_disease"]): r["count"]
        for r in stats.contingency(enriched, ["sex"], S.target_column).collect()
    }
    assert cells == {("Female", 0): 3, ("Female", 1): 1, ("Male", 0): 3, ("Male", 1): 4}
    row = stats.chi_square(enriched, ["sex"], S.target_column).first()
    assert (row["chi2_statistic"], row["degrees_of_freedom"], row["p_value"]) == (0.1604, 1, 0.688773)
    assert (row["cramers_v"], row["effect_size"], row["significant"]) == (0.1208, "Small", "No")


def test_frequencies_keep_null_category(enriched):
    rows = summarize.frequencies(enriched, ["sex"]).collect()
    got = {r["category"]: (r["count"], r["percentage"]) for r in rows}
    assert got[None] == (1, 8.33)
    assert sum(c for c, _ in got.values()) == 12


def test_no_python_evaluation_in_plans(enriched):
    for name in S.export_names[:12]:
        plan = jobs.report_table(enriched, name)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_flag_text_is_not_trimmed(spark):
    df = spark.createDataFrame([(" TRUE",), ("True",), ("yes",), ("1",), ("",), (None,)], "fbs string")
    got = [r["fbs"] for r in cl.parse_booleans(df, ["fbs"]).collect()]
    assert got == [None, True, None, None, None, None]


def test_zero_and_junk_measures(spark):
    # Made-up raw values covering spaces, decimals, junk words and zeros.
    df = spark.createDataFrame([(" 245",), ("245.0",), ("0",), ("0.5",), ("NaN",), ("n/a",), ("",), ("1e999",)], "chol string")
    got = [r["chol"] for r in cl.zero_as_null(df, ["chol"]).collect()]
    assert got == [245.0, 245.0, None, 0.5, None, None, None, None]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  Male  ",), ("\tMale",), ("Female ",), ("   ",)], "sex string")
    got = [r["sex"] for r in cl.trim_categories(df, ["sex"]).collect()]
    assert got == ["Male", "\tMale", "Female ", ""]


def test_null_fall_through_can_be_kept(spark):
    from cohortlens.functions.columns import band, binarize, recode

    df = spark.createDataFrame([(None,), (70.0,)], "x double")
    row = df.select(
        band(F.col("x"), [40, 50], ["a", "b", "c"], keep_null=True).alias("b"),
        binarize(F.col("x"), 0, keep_null=True).alias("y"),
        recode(F.col("x"), [(0, "None")], "Other", keep_null=True).alias("r"),
    ).collect()
    assert tuple(row[0]) == (None, None, None)
    assert tuple(row[1]) == ("c", 1, "Other")


def test_all_text_input_cleans_the_same(spark, raw):
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    measures = ["age", "trestbps", "chol", "thalch", "oldpeak", "ca", "num", "fbs", "exang"]
    a = cl.clean(raw, S).select("id", *measures)
    b = cl.clean(as_text, S).select(F.col("id").cast("int").alias("id"), *measures)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_names_with_spaces_and_dots(spark, enriched):
    odd = enriched.withColumnRenamed("chol", "chol level").withColumnRenamed("sex", "patient.sex")
    desc = {r["variable"]: r for r in summarize.descriptive_stats(odd, ["chol level"]).collect()}
    assert desc["chol level"]["mean"] is not None
    freq = summarize.frequencies(odd, ["patient.sex"]).collect()
    assert sum(r["count"] for r in freq) == 12
    t = stats.t_test(odd, ["chol level"], S.target_column).first()
    assert t["variable"] == "chol level"
    chi = stats.chi_square(odd, ["patient.sex"], S.target_column).first()
    assert chi["chi2_statistic"] == 0.1604


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_report_equals_per_table_builders(spark, scratch, folder):
    from cohortlens.plans import queries
    from table_folders import data_dir

    e = queries.enriched_records(spark, data_dir(folder))
    path = os.path.join(scratch, "enriched")
    e.write.parquet(path)
    e = spark.read.parquet(path)
    one_pass = jobs.grouped_report_tables(e, scratch, S)
    assert len(one_pass) == 7
    for name, table in one_pass.items():
        want = jobs.report_table(e, name, S)
        assert table.columns == want.columns, name
        assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0, name
        assert [tuple(r) for r in table.collect()] == [tuple(r) for r in want.collect()] or name in (
            "02_categorical_frequencies", "07_group_summary", "09_risk_by_sex", "11_severity_distribution"
        ), name
