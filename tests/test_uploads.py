"""Parsing uploaded CSV lines and validating files, against a plain-Python reading of the rules."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from cohortlens.operators.uploads import manifest_check
from cohortlens.plans.queries import COHORT_CSV_FIELDS
from cohortlens.sources.csv import parse_csv_lines
from table_folders import data_dir

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def split_fields(line: str):
    """Split one CSV line; None when quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            if '"' in line[i:j]:
                return None
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def convert(value: str, dtype: str):
    """(ok, typed value) for one field."""
    if dtype == "string":
        return True, (value if value != "" else None)
    if value in ("", "NA"):
        return True, None
    if dtype in LIMITS:
        if not INT.fullmatch(value) or not -LIMITS[dtype] <= int(value) < LIMITS[dtype]:
            return False, None
        return True, int(value)
    if not DEC.fullmatch(value):
        return False, None
    return True, float(value)


def brute_force(rows):
    files = defaultdict(list)
    for file_id, line_no, line in rows:
        files[file_id].append((line_no, line))
    accepted, rejected = {}, set()
    for file_id, lines in files.items():
        lines.sort()
        header = lines[0][1].rstrip("\r").lstrip("\ufeff")
        for line_no, line in lines[1:]:
            body = line[:-1] if line.endswith("\r") else line
            if body.strip(" ") == "" or body == header:
                continue
            fields = split_fields(body)
            if fields is None or len(fields) != len(COHORT_CSV_FIELDS):
                rejected.add((file_id, line_no))
                continue
            typed = [convert(v, t) for v, (_, t) in zip(fields, COHORT_CSV_FIELDS)]
            if all(ok for ok, _ in typed):
                accepted[(file_id, line_no)] = tuple(v for _, v in typed)
            else:
                rejected.add((file_id, line_no))
    return accepted, rejected


@pytest.mark.parametrize("written", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_plain_reading(spark, scratch, folder, written):
    lines = spark.read.parquet(f"{data_dir(folder)}/upload_lines.parquet")
    want_acc, want_rej = brute_force([tuple(r) for r in lines.collect()])
    acc, rej = parse_csv_lines(lines, COHORT_CSV_FIELDS, work=f"{scratch}/parsed" if written else None)
    got_acc = {(r[0], r[1]): tuple(r[2:]) for r in acc.collect()}
    got_rej = {(r["file_id"], r["line_no"]) for r in rej.collect()}
    assert got_rej == want_rej
    assert got_acc.keys() == want_acc.keys()
    assert got_acc == want_acc


def test_edge_lines(spark):
    # Made-up file: a byte-order mark, carriage returns, a repeated header,
    # quoted commas and quotes, an unclosed quote, short and long lines.
    header = "id,age,sex,dataset,cp,trestbps,chol,fbs,restecg,thalch,exang,oldpeak,slope,ca,thal,num"
    good = '7,50,Male,site_a,"asym, ptomatic",120,"2""40",TRUE,normal,150,FALSE,1.5,flat,NA,,1'
    text = [
        "\ufeff" + header + "\r",
        good + "\r",
        "",
        header,
        '8,50,Male,site_a,"unclosed,120,240,TRUE,normal,150,FALSE,1.5,flat,0,normal,1',
        "9,50,Male",
        good + ",extra",
        "10,5x,Male,site_a,cp,120,240,TRUE,normal,150,FALSE,1.5,flat,0,normal,1",
        '11,"NA",Male,site_a,cp,"",240,TRUE,normal,150,FALSE,1e1,flat,0,normal,1',
    ]
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text)], "file_id bigint, line_no int, line string")
    acc, rej = parse_csv_lines(df, COHORT_CSV_FIELDS)
    rows = {r["line_no"]: r for r in acc.collect()}
    assert sorted(rows) == [2, 9]
    assert rows[2]["cp"] == "asym, ptomatic" and rows[2]["chol"] == '2"40' and rows[2]["ca"] is None
    assert rows[2]["thal"] is None
    assert rows[9]["age"] is None and rows[9]["trestbps"] is None and rows[9]["oldpeak"] == 10.0
    reasons = {r["line_no"]: r["reason"] for r in rej.collect()}
    assert set(reasons) == {5, 6, 7, 8}
    assert reasons[5] == "unclosed quote" and reasons[8] == "not a number: age"


def test_manifest_check_against_plain_counts(spark):
    root = data_dir("sf0.01")
    files = spark.read.parquet(f"{root}/upload_files.parquet")
    lines = spark.read.parquet(f"{root}/upload_lines.parquet")
    acc, rej = parse_csv_lines(lines, COHORT_CSV_FIELDS)
    got = {r["file_id"]: r for r in manifest_check(files, lines, acc, rej).collect()}

    raw_lines = [tuple(r) for r in lines.collect()]
    want_acc, want_rej = brute_force(raw_lines)
    content = defaultdict(list)
    for file_id, line_no, line in raw_lines:
        content[file_id].append((line_no, line))
    order = sorted((r["uploaded_at"], r["file_id"]) for r in files.collect())
    first_of = {}
    for _, fid in order:
        key = tuple(sorted(content.get(fid, [])))
        first_of.setdefault(key, fid)
    assert len(got) == files.count()
    for f in files.collect():
        fid = f["file_id"]
        parsed = sum(1 for k in want_acc if k[0] == fid)
        rejected = sum(1 for k in want_rej if k[0] == fid)
        first = first_of[tuple(sorted(content.get(fid, [])))]
        status = "undeclared" if f["declared_rows"] is None else ("ok" if f["declared_rows"] == parsed else "mismatch")
        row = got[fid]
        assert (row["parsed_rows"], row["rejected_lines"], row["status"]) == (parsed, rejected, status)
        assert row["duplicate_of"] == (first if first != fid else None)
