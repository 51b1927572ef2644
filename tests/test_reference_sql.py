"""Each query that has reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from cohortlens.plans import queries, studies
from cohortlens.streaming import jobs as streaming_jobs
from cohortlens.plans.reference_sql import reference_sql
from compare import diff, same_rows
from table_folders import data_dir

TABLES = ("cohort_records", "record_changes", "upload_files", "upload_lines", "sites", "exam_readings")
SQL = reference_sql()


# On the odd tables several rows of one id share their latest arrival time, and
# any one of them may be kept; results built on that choice are compared at sf0.01 only.
TIE_DEPENDENT = {
    "disease_free_survival",
    "ecg_reread_list",
    "patient_exam_summary",
    "patient_outcome_transitions",
    "record_change_merge",
    "record_dedup_latest",
    "record_history_job",
    "risk_level_changes_job",
    "stream_change_merge",
}
MODULES = (queries, studies, streaming_jobs)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_dir(folder)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck():
    return {folder: _duck(folder) for folder in ("sf0.01", "odd")}


CASES = [("sf0.01", n) for n in sorted(SQL)] + [("odd", n) for n in sorted(SQL) if n not in TIE_DEPENDENT]


@pytest.mark.parametrize("folder, name", CASES)
def test_query_matches_reference(spark, duck, folder, name):
    query = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    df = query(spark, data_dir(folder))
    got = df.collect()
    rel = duck[folder].sql(SQL[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert same_rows(got, want), diff(got, want)
