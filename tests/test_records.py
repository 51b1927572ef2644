"""Record state and feed-quality reports, checked against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import normalize_key
from cohortlens.operators import quality, records
from cohortlens.plans import queries
from table_folders import data_dir

IMAGE = queries.IMAGE_COLUMNS


def _latest_by_python(rows, columns):
    best = {}
    for r in rows:
        d = dict(zip(columns, r))
        cur = best.get(d["id"])
        if cur is None or d["loaded_at"] > cur["loaded_at"]:
            best[d["id"]] = d
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_per_key(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/cohort_records.parquet")
    got = {r["id"]: r.asDict() for r in records.latest_per_key(raw, "id", "loaded_at").collect()}
    rows = [tuple(r) for r in raw.collect()]
    want = _latest_by_python(rows, raw.columns)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k]["loaded_at"] == w["loaded_at"]
        # A kept row is one whole stored row of that id.
        assert tuple(got[k].values()) in {r for r in rows if r[0] == k}


def _merge_by_python(latest, changes):
    table = {k: {c: v[c] for c in IMAGE} | {"updated_at": v["loaded_at"], "last_change_id": None} for k, v in latest.items()}
    for ch in sorted(changes, key=lambda c: c["change_id"]):
        rid = ch["record_id"]
        if ch["op"] == "delete":
            table.pop(rid, None)
        elif ch["op"] in ("insert", "update"):
            image = {c: ch[c] for c in IMAGE if c not in ("id", "comment")}
            table[rid] = {"id": rid, **image, "comment": None, "updated_at": ch["changed_at"], "last_change_id": ch["change_id"]}
    return table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_merge_matches_sequential_application(spark, folder):
    root = data_dir(folder)
    raw = spark.read.parquet(f"{root}/cohort_records.parquet")
    changes = spark.read.parquet(f"{root}/record_changes.parquet")
    latest = {r["id"]: r.asDict() for r in records.latest_per_key(raw, "id", "loaded_at").collect()}
    want = _merge_by_python(latest, [r.asDict() for r in changes.collect()])
    got = {r["id"]: r.asDict() for r in records.current_records(queries.merged_state(spark, root)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == {c: want[k][c] for c in got[k]}, k


def test_change_merge_is_idempotent_and_split_independent(spark):
    root = data_dir("sf0.01")
    changes = spark.read.parquet(f"{root}/record_changes.parquet")
    once = queries.merged_state(spark, root)
    twice = records.apply_changes(once, changes, "id", IMAGE)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    start = records.record_state(queries.latest_records(spark, root), IMAGE, "id", "loaded_at")
    # Apply the feed in two parts, later change ids first.
    late = changes.where(F.col("change_id") % 2 == 0)
    early = changes.where(F.col("change_id") % 2 == 1)
    split = records.apply_changes(records.apply_changes(start, late, "id", IMAGE), early, "id", IMAGE)
    a, b = records.current_records(once), records.current_records(split)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_report(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/cohort_records.parquet")
    site = normalize_key(F.col("dataset"))
    got = {r["site"]: tuple(r)[1:] for r in quality.duplicate_report(raw.withColumn("site", site), "site", "id").collect()}
    rows = raw.withColumn("site", site).collect()
    per_site = defaultdict(list)
    for r in rows:
        per_site[r["site"]].append(tuple(r))
    want = {}
    for s, rs in per_site.items():
        by_id = defaultdict(set)
        for r in rs:
            by_id[r[0]].add(r)
        want[s] = (len(rs), len(by_id), len(rs) - len(set(rs)), sum(1 for v in by_id.values() if len(v) >= 2))
    assert got == want


def test_orphans_by_stored_value(spark):
    root = data_dir("odd")
    raw = spark.read.parquet(f"{root}/cohort_records.parquet")
    sites = spark.read.parquet(f"{root}/sites.parquet")
    codes = {r["site_code"] for r in sites.collect()}
    got = {r["dataset"]: r["rows"] for r in quality.orphan_values(raw, "dataset", sites, "site_code").collect()}
    want = Counter(r["dataset"] for r in raw.collect() if r["dataset"] is None or r["dataset"].strip().lower() not in codes)
    assert got == dict(want)


def test_patient_summary_last_record(spark):
    rows = [
        (1, 10, " A", "2020-01-01 00:00:00", 0),
        (2, 10, "a", "2021-01-01 00:00:00", None),
        (3, 10, "b", "2021-01-01 00:00:00", 2),
        (4, 11, None, "2020-05-05 00:00:00", None),
        (5, None, "c", "2020-05-05 00:00:00", 1),
    ]
    df = spark.createDataFrame(rows, "id bigint, patient_id bigint, dataset string, exam_ts string, num int").withColumn(
        "exam_ts", F.to_timestamp("exam_ts")
    )
    df = df.withColumn("site", normalize_key(F.col("dataset")))
    got = {r["patient_id"]: r for r in quality.patient_summary(df, "patient_id", "id", "site", "exam_ts", "num").collect()}
    assert set(got) == {10, 11}
    assert (got[10]["exams"], got[10]["sites"], got[10]["last_record_id"], got[10]["last_num"], got[10]["ever_disease"]) == (3, 2, 3, 2, True)
    assert (got[11]["sites"], got[11]["last_num"], got[11]["ever_disease"]) == (0, None, False)


def test_late_arrivals_edge(spark):
    rows = [
        ("a", "2020-01-01 00:00:00", "2020-01-08 00:00:00"),
        ("a", "2020-01-01 00:00:00", "2020-01-08 00:00:01"),
        ("a", "2020-01-01 00:00:00", "2020-01-01 12:00:00"),
    ]
    df = spark.createDataFrame(rows, "site string, e string, l string").select(
        "site", F.to_timestamp("e").alias("e"), F.to_timestamp("l").alias("l")
    )
    row = quality.late_arrivals(df, "site", "e", "l").first()
    assert (row["rows"], row["late_rows"], row["late_pct"], row["max_delay_days"]) == (3, 1, 33.33, 7.0)


def test_category_spellings_counts(spark):
    from cohortlens.operators.profile import category_spellings

    # Made-up spellings: case variants, outer spaces and a no-break space.
    df = spark.createDataFrame([("Male",), ("male",), (" Male ",), ("Male ",), ("Female",), (None,)], "sex string")
    got = {r["spelling"]: (r["canonical"], r["rows"], r["variants"]) for r in category_spellings(df, ["sex"]).collect()}
    assert got["Male"] == ("male", 1, 4) and got["Female"] == ("female", 1, 1)
    assert got["Male "] == ("male", 1, 4) and None not in got
    assert Counter(v[0] for v in got.values()) == Counter({"male": 4, "female": 1})
