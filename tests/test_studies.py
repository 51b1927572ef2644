"""Follow-up studies, readings and the risk model in use, against plain-Python versions and laws that must hold.

All patients, readers and devices in here are made up.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import normalize_key
from cohortlens.operators import followup, ordered, readings, records, screening
from cohortlens.operators import model as ml
from cohortlens.plans import jobs, queries, studies
from cohortlens.sources.csv import read_csv, write_csv
from cohortlens.study import HEART_STUDY as S
from cohortlens.study import PointRule
from table_folders import data_dir


def auc(pairs) -> float | None:
    """The share of case and control pairs in which the case scores higher, ties counting half."""
    counts = defaultdict(lambda: [0, 0])
    for score, case in pairs:
        counts[score][case] += 1
    below = wins = 0
    for score in sorted(counts):
        controls, cases = counts[score]
        wins += cases * (below + controls / 2)
        below += controls
    cases = sum(c[1] for c in counts.values())
    return wins / cases / below if cases and below else None


# --- Readings ---------------------------------------------------------------------------------


def made_readings(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "reading_id long, record_id long, reader_code string, restecg string, second int"
    ).withColumn("read_at", F.timestamp_seconds("second"))


@pytest.mark.parametrize("block", [readings.READER_BLOCK, 3])
def test_reader_agreement_in_blocks(spark, block, monkeypatch):
    monkeypatch.setattr(readings.reader_pairs, "__defaults__", (block,))
    draw = random.Random(3)
    names = [f"r{i}" for i in range(40)]
    rows = [(draw.randint(0, 25), draw.choice(names), draw.choice(["a", " A ", "b", "c", "", None]), draw.randint(0, 9)) for _ in range(900)]
    rows += [(99, name, "a", 0) for name in names] + [(98, "x", "a", 0), (98, "Y ", "a", 0), (98, None, "a", 0)]
    last = {}
    for i, (record, reader, label, second) in enumerate(rows):
        label = (label or "").strip().lower()
        if reader and label:
            key = record, reader.strip().lower()
            last[key] = max(last.get(key, (-1, -1, "")), (second, i, label))
    by_record = defaultdict(dict)
    for (record, reader), (_, _, label) in last.items():
        by_record[record][reader] = label
    shared = defaultdict(list)
    for classes in by_record.values():
        for a, b in combinations(sorted(classes), 2):
            shared[a, b].append((classes[a], classes[b]))
    got = {(r["reader_a"], r["reader_b"]): tuple(r)[2:] for r in readings.reader_agreement(made_readings(spark, rows)).collect()}
    assert got.keys() == shared.keys()
    for pair, labels in shared.items():
        n, same = len(labels), sum(a == b for a, b in labels)
        left, right = Counter(a for a, _ in labels), Counter(b for _, b in labels)
        chance = sum(left[c] * right[c] for c in left) / n**2
        assert got[pair][:2] == (n, same)
        assert got[pair][2] is None if chance == 1 else math.isclose(got[pair][2], (same / n - chance) / (1 - chance), abs_tol=1e-6)


def test_no_readings(spark):
    assert readings.reader_agreement(made_readings(spark, [])).count() == 0


def test_devices_alone_alike_and_apart(spark):
    rows = [("a", "D1 ", 1, 1.0), ("a", "d1", 1, 2.0), ("a", "d1", 2, 1.5), ("a", "d1", 3, 1.7), ("a", "d2", 4, 3.0), ("a", "d2", 5, 3.2), ("a", None, 6, 9.0), ("b", "d1", 7, 1.0), ("c", "x", 8, 2.0), ("c", "y", 9, 2.0), ("c", "y", 10, 2.0)]
    table = spark.createDataFrame(rows, "site_code string, device_code string, record_id long, oldpeak double")
    got = {(r["site_code"], r["device_code"]): tuple(r)[2:] for r in readings.device_check(table).collect()}
    # Values 1.5, 1.5 and 1.7 against 3.0 and 3.2: pooled variance (0.08 / 3 + 0.02) / 3.
    t = (3.1 - 4.7 / 3) / math.sqrt((0.08 / 3 + 0.02) / 3 * (1 / 3 + 1 / 2))
    assert got["a", "d1"][:3] == (3, 2, round(4.7 / 3 - 3.1, 6))
    assert math.isclose(got["a", "d1"][3], t, abs_tol=1e-6) and got["a", "d1"][5] == "Yes"
    assert got["a", "d2"][3] == -got["a", "d1"][3]
    assert got["b", "d1"] == (1, 0, None, None, None, "No")
    assert got["c", "x"] == (1, 2, 0.0, None, None, "No")


# --- Patients over time -------------------------------------------------------------------------


def test_survival_ends_at_zero_when_all_have_the_event(spark):
    times = spark.createDataFrame([("Low", 3, True), ("Low", 3, False), ("Low", 5, True), ("Low", 8, True), ("High", 2, False)], "level string, days int, event boolean")
    got = [tuple(r) for r in followup.survival_curve(times, "level").orderBy("day").collect()]
    assert [g[:4] for g in got] == [("Low", 3, 4, 1), ("Low", 5, 2, 1), ("Low", 8, 1, 1)]
    assert [round(g[4], 12) for g in got] == [0.75, 0.375, 0.0]


def test_first_event_at_the_time_of_the_first_exam(spark):
    rows = [(1, 1, 0, 0, "Low"), (1, 2, 0, 2, "High"), (2, 3, 0, 1, "Low"), (3, 4, 0, 0, "Low"), (3, 5, 200_000, 0, "High")]
    exams = spark.createDataFrame(rows, "patient long, id long, second int, num int, level string").withColumn("ts", F.timestamp_seconds("second"))
    got = sorted(tuple(r) for r in followup.time_to_event(exams, "patient", "id", "ts", F.col("num") > 0, "level").collect())
    assert got == [(1, "Low", 0, True), (3, "Low", 2, False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stratum_is_matched_in_full(spark, folder):
    current = queries.latest_records(spark, data_dir(folder))
    last = {}
    for r in current.withColumn("site", normalize_key(F.col("dataset"))).withColumn("sex", normalize_key(F.col("sex"))).collect():
        if r["patient_id"] is not None:
            last[r["patient_id"]] = max(last.get(r["patient_id"], r), r, key=lambda r: (r["exam_ts"], r["id"]))
    people = {r["id"]: r for r in last.values() if r["num"] is not None and r["age"] is not None and r["sex"] and r["site"]}
    strata = defaultdict(Counter)
    for r in people.values():
        strata[r["site"], r["sex"], r["age"]][r["num"] > 0] += 1
    pairs = studies.matched_controls_job(spark, data_dir(folder)).collect()
    for p in pairs:
        case, control = people[p["case_id"]], people[p["control_id"]]
        assert case["num"] > 0 and control["num"] == 0
        assert all((p["site"], p["sex"], p["age"]) == (r["site"], r["sex"], r["age"]) for r in (case, control))
    assert len({i for p in pairs for i in (p["case_id"], p["control_id"])}) == 2 * len(pairs)
    assert Counter((p["site"], p["sex"], p["age"]) for p in pairs) == Counter({k: n for k, c in strata.items() if (n := min(c[True], c[False]))})


def test_open_versions_are_the_merged_records(spark):
    root = data_dir("odd")
    history = studies.record_history_job(spark, root)
    columns = [c for c in queries.IMAGE_COLUMNS if c != "id"]
    open_now = history.where("valid_to is null").select("id", *columns)
    merged = records.current_records(queries.merged_state(spark, root)).select("id", *columns)
    assert open_now.exceptAll(merged).isEmpty() and merged.exceptAll(open_now).isEmpty()
    assert history.where("valid_to < valid_from").isEmpty()


# --- The risk model -------------------------------------------------------------------------------


def test_running_totals_over_many_ranges(spark, scratch):
    draw = random.Random(8)
    rows = [(draw.choice([None, 1, 2, 2, 2, 3]), i, draw.randint(0, 5)) for i in range(500)]
    table = spark.createDataFrame(rows, "a int, b int, n long").repartition(7)
    got = {(r["a"], r["b"]): r["n_before"] for r in ordered.running_totals(table, ["a", "b"], ["n"], f"{scratch}/ranges").collect()}
    before = 0
    for a, b, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        assert got[a, b] == before
        before += n


def test_auc_of_each_group(spark, scratch):
    draw = random.Random(6)
    rows = [(draw.choice(["n", "s", None]), draw.choice([0.1, 0.2, draw.random()]), draw.randint(0, 1)) for _ in range(400)] + [("one", 0.5, 1), ("one", 0.6, 1)]
    table = spark.createDataFrame(rows, "region string, p double, y int")
    got = {r["region"]: r["auc"] for r in screening.auc_by_group(table, "region", "p", "y", f"{scratch}/counts").collect()}
    for region in ("n", "s", None):
        assert math.isclose(got[region], auc((p, y) for r, p, y in rows if r == region))
    assert got["one"] is None


def test_odds_ratio_of_one_factor_is_that_of_its_table(spark):
    counts = {(1, 1): 30, (1, 0): 10, (0, 1): 20, (0, 0): 40}
    rows = [key for key, n in counts.items() for _ in range(n)]
    rules = (PointRule("x", ">=", 1, 2),)
    for copies in (1, 2):
        row = ml.factor_odds_ratios(spark.createDataFrame(rows * copies, "x int, y int"), rules, "y").first()
        error = math.sqrt(sum(1 / (copies * n) for n in counts.values()))
        assert tuple(row)[:3] == ("x", 2, 40 * copies)
        assert math.isclose(row["odds_ratio"], 30 * 40 / (10 * 20), rel_tol=1e-9)
        assert math.isclose(row["ci_low"], 6 * math.exp(-1.959964 * error), rel_tol=1e-9)
        assert math.isclose(row["ci_high"], 6 * math.exp(1.959964 * error), rel_tol=1e-9)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, 0, 0), (1, 0, 1), (0, 1, 0), (1, 1, 1)] * 9,  # the first factor tells the outcomes apart
        [(0, 0, 0), (1, 0, 1), (1, 1, 0), (0, 1, 0), (1, 0, 0)] * 9,  # so do both, all but for some rows
        [(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 0)] * 9,  # both factors are one
        [(0, 1, 0), (1, 1, 1), (0, 1, 1), (1, 1, 0)] * 9,  # the second never changes
        [(0, 0, 1), (1, 0, 1), (0, 1, 1), (1, 1, 1)] * 9,  # there is one outcome
    ],
)
def test_no_odds_ratio_without_a_finite_maximum(spark, rows):
    table = spark.createDataFrame(rows, "a int, b int, y int")
    got = ml.factor_odds_ratios(table, (PointRule("a", ">=", 1), PointRule("b", ">=", 1)), "y").collect()
    assert [r["factor_rows"] for r in got] == [sum(r[0] for r in rows), sum(r[1] for r in rows)]
    assert all(r[c] is None for r in got for c in ("odds_ratio", "ci_low", "ci_high"))


def test_odds_ratios_solve_the_score_equations(spark):
    root = data_dir("sf0.01")
    got = {r["risk_factor"]: r for r in studies.risk_factor_odds_ratios(spark, root).collect()}
    flags = [F.coalesce(ml.rule_test(r), F.lit(False)).cast("int").alias(f"x{i}") for i, r in enumerate(S.score_rules)]
    rows = [tuple(r) for r in queries.enriched_records(spark, root).select(*flags, S.target_column).collect()]
    slopes = [math.log(got[r.column]["odds_ratio"]) for r in S.score_rules]
    scores = [sum(b * x for b, x in zip(slopes, row)) for row in rows]
    # With the right slopes, one intercept makes the residuals add up to 0 overall and over each factor's rows.
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        over = sum(1 / (1 + math.exp(-(middle + s))) - row[-1] for s, row in zip(scores, rows))
        low, high = (low, middle) if over > 0 else (middle, high)
    off = [1 / (1 + math.exp(-(low + s))) - row[-1] for s, row in zip(scores, rows)]
    for i in range(len(S.score_rules)):
        assert abs(sum(o * row[i] for o, row in zip(off, rows))) < 1e-5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_groups(spark, folder):
    rows = studies.risk_model_calibration(spark, data_dir(folder)).orderBy("decile").collect()
    total, cases = queries.enriched_records(spark, data_dir(folder)).agg(F.count("*"), F.sum(S.target_column)).first()
    sizes = [r["total_count"] for r in rows]
    assert [r["decile"] for r in rows] == list(range(1, 11))
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 1 and sum(r["disease_count"] for r in rows) == cases
    assert all(a["max_probability"] <= b["min_probability"] for a, b in zip(rows, rows[1:]))
    assert abs(sum(r["mean_probability"] * r["total_count"] for r in rows) - cases) <= 0.005 * total
    assert sum(abs(r["observed_rate"] - r["mean_probability"]) for r in rows) / 10 <= 0.05


def test_fewer_rows_than_groups(spark, scratch):
    table = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.5, 1)], "p double, y int")
    got = screening.equal_groups(table, "p", "y", 10, f"{scratch}/three").collect()
    assert len(got) == 3 and {r["total_count"] for r in got} == {1}


def test_uploads_scored_by_the_saved_model(spark, scratch):
    root = data_dir("sf0.01")
    scored = studies.upload_risk_scoring_job(spark, root)
    accepted, _ = queries.parsed_uploads(spark, root)
    assert scored.count() == accepted.count() and scored.where("probability is null or probability not between 0 and 1").isEmpty()
    # A record scored alone, as an upload, has the probability it has in the cohort.
    raw = queries.raw_records(spark, root)
    in_cohort = {r["id"]: r["probability"] for r in jobs.fit_risk_model(raw, f"{scratch}/model").dropDuplicates(["id"]).collect()}
    once = raw.groupBy("id").count().where("count = 1").select("id")
    some = raw.join(once, "id").where("id % 97 = 0").drop("exam_ts", "loaded_at", "comment")
    alone = jobs.score_records(some, f"{scratch}/model", ["id"]).collect()
    assert alone and all(math.isclose(r["probability"], in_cohort[r["id"]], abs_tol=1e-9) for r in alone)
    means = queries.imputation_means(spark, root)
    e = jobs.enrich(jobs.clean(accepted, S, means=means), S).select("file_id", "line_no", S.score_column, S.target_column)
    rows = scored.join(e, ["file_id", "line_no"]).collect()
    assert auc((r["probability"], r[S.target_column]) for r in rows) >= auc((r[S.score_column], r[S.target_column]) for r in rows)


def test_regions_validated_by_models_of_the_others(spark):
    rows = studies.risk_model_region_validation(spark, data_dir("sf0.01")).collect()
    total = queries.raw_records(spark, data_dir("sf0.01")).count()
    assert sum(r["total_count"] for r in rows) == total and len({r["region"] for r in rows}) == len(rows)
    for r in rows:
        if r["total_count"] >= 1_000:
            assert r["model_auc"] >= r["score_auc"]
            assert abs(r["mean_probability"] - r["disease_count"] / r["total_count"]) <= 0.05


def test_one_region_only_has_no_model(spark, scratch):
    table = spark.createDataFrame([("n", 1, 3), ("n", 0, 2)], f"region string, {S.target_column} int, {S.score_column} int")
    table = table.withColumns({name: F.lit(0.0) for name in ml.risk_features(S)})
    assert [tuple(r) for r in jobs.validate_by_group(table, "region", scratch).collect()] == [("n", 2, 1, None, None, 1.0)]


# --- The whole job from CSV -------------------------------------------------------------------------


def test_report_from_uploaded_files(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/upload_lines.parquet")
    accepted, quarantined = queries.parsed_uploads(spark, data_dir("sf0.01"))
    for _ in range(2):
        cleaned = jobs.upload_report(lines, queries.COHORT_CSV_FIELDS, scratch)
    want = jobs.clean(accepted, S)
    assert cleaned.columns == ["file_id", "line_no", *[name for name, _ in queries.COHORT_CSV_FIELDS]]
    assert cleaned.exceptAll(want).isEmpty() and want.exceptAll(cleaned).isEmpty()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == quarantined.count() > 0
    assert set(jobs.PROFILE_TABLES) == set(os.listdir(f"{scratch}/profile"))
    enriched = jobs.enrich(want, S)
    for name, table in jobs.report_tables(enriched, S).items():
        back = read_csv(spark, f"{scratch}/{name}", table.schema)
        assert back.count() == table.count(), name
    rates = read_csv(spark, f"{scratch}/{S.export_names[7]}", jobs.report_table(enriched, S.export_names[7]).schema)
    assert sorted(map(tuple, rates.collect())) == sorted(map(tuple, jobs.report_table(enriched, S.export_names[7]).collect()))


def test_large_csv_files_are_read_by_many_tasks(spark, scratch):
    write_csv(spark.range(60_000).selectExpr("id", "repeat('x', 20) as text"), f"{scratch}/large")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = read_csv(spark, f"{scratch}/large", "id long, text string")
        assert split.select(F.spark_partition_id()).distinct().count() > 4
        assert split.agg(F.count("*"), F.sum("id")).first() == (60_000, 60_000 * 59_999 // 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_whole_job_from_a_csv_file_returns_the_cleaned_table(spark, scratch):
    raw = queries.raw_records(spark, data_dir("sf0.001")).withColumn("comment", F.lit("two\nlines"))
    write_csv(raw, f"{scratch}/source")
    cleaned = jobs.run(spark, f"{scratch}/source", f"{scratch}/out", source_format="csv", schema=raw.schema, multi_line=True)
    want = jobs.clean(raw, S)
    assert cleaned.columns == raw.columns and cleaned.exceptAll(want).isEmpty() and want.exceptAll(cleaned).isEmpty()
    assert set(S.export_names) <= set(os.listdir(f"{scratch}/out"))
