"""Data-quality reports over the raw feed: re-sends, late arrivals, unknown sites, patients.

All work per site or per patient is a grouped aggregate; lookups against the
site list happen after aggregation, so the join sees one row per distinct
stored value, never one per exam row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import normalize_key, round_half_up
from cohortlens.operators.profile import missing_by_group, unparsable_tests
from cohortlens.operators.reshape import join_null_safe, q

MICROS_PER_DAY = 86_400_000_000


def duplicate_report(df: DataFrame, group: str, key: str) -> DataFrame:
    """Per group: rows, distinct keys, exact repeats and keys with conflicting rows.

    Exact repeats are rows minus distinct rows (all columns equal, nulls equal);
    a conflicting key has two or more distinct rows within the group. Three
    aggregates: distinct rows (keyed by the whole row, so no hot key), then
    rows per key, then per group, each with a partial step.
    """
    cols = [c for c in df.columns]
    distinct_rows = df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(q(group), q(key)).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")
    )
    return per_key.groupBy(q(group)).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_ids"),
    )


def late_arrivals(df: DataFrame, group: str, event_ts: str, arrival_ts: str, late_after_days: float = 7.0) -> DataFrame:
    """Per group: rows, rows arriving more than ``late_after_days`` after the event,
    their percentage and the longest delay in days (2 decimals)."""
    delay = F.unix_micros(q(arrival_ts)) - F.unix_micros(q(event_ts))
    limit = int(late_after_days * MICROS_PER_DAY)
    return (
        df.withColumn("_delay", delay)
        .groupBy(q(group))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > limit).alias("late_rows"),
            F.max("_delay").alias("_max"),
        )
        .select(
            q(group),
            "rows",
            "late_rows",
            round_half_up(F.col("late_rows") * 100.0 / F.col("rows"), 2).alias("late_pct"),
            round_half_up(F.col("_max") / float(MICROS_PER_DAY), 2).alias("max_delay_days"),
        )
    )


def orphan_values(df: DataFrame, value_col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Stored values (exact; null is a value) whose normalised form is null or unknown.

    Rows are counted per stored value first, then the few distinct values are
    matched against the known codes.
    """
    per_value = df.groupBy(q(value_col)).agg(F.count(F.lit(1)).alias("rows"))
    codes = known.select(q(known_col).alias("_code")).distinct()
    tagged = per_value.withColumn("_site", normalize_key(q(value_col)))
    matched = tagged.join(codes, tagged["_site"] == codes["_code"], "left")
    return matched.where(F.col("_code").isNull()).select(q(value_col), "rows")


def patient_summary(
    records: DataFrame,
    patient: str,
    record_id: str,
    site: str,
    exam_ts: str,
    grade: str,
) -> DataFrame:
    """Per non-null patient: exams, distinct sites, first and last exam, the last
    record (latest exam, ties to the larger id), its grade, and whether any grade
    was above 0."""
    last = F.struct(q(exam_ts), q(record_id))
    return (
        records.where(q(patient).isNotNull())
        .groupBy(q(patient))
        .agg(
            F.count(F.lit(1)).alias("exams"),
            F.count_distinct(q(site)).alias("sites"),
            F.min(q(exam_ts)).alias("first_exam_ts"),
            F.max(q(exam_ts)).alias("last_exam_ts"),
            F.max_by(q(record_id), last).alias("last_record_id"),
            F.max_by(q(grade), last).alias("last_num"),
            F.coalesce(F.max(q(grade) > 0), F.lit(False)).alias("ever_disease"),
        )
    )


def match_sites(df: DataFrame, site: str, sites: DataFrame, site_code: str, attrs: Sequence[str]) -> DataFrame:
    """Left-join site attributes onto an already aggregated per-site table."""
    lookup = sites.select(q(site_code).alias(site), *[q(a) for a in attrs])
    return join_null_safe(df, lookup, [site], how="left")


def withhold_small_groups(df: DataFrame, keys: Sequence[str], person: str, least: int) -> tuple[DataFrame, DataFrame]:
    """``df`` without the groups of equal ``keys`` that hold fewer than ``least`` different persons, and the groups.

    Null is a value of a key, and rows without a person add none, so sending rows
    again never releases a group. The groups say how many ``rows`` and ``persons``
    each has and whether it is ``released``.
    """
    persons = df.groupBy(*map(q, keys), q(person)).agg(F.count(F.lit(1)).alias("rows"))
    groups = persons.groupBy(*map(q, keys)).agg(F.sum("rows").alias("rows"), F.count(q(person)).alias("persons"))
    groups = groups.withColumn("released", F.col("persons") >= least)
    return join_null_safe(df, groups.where("released").select(*map(q, keys)), keys), groups


def site_quality_scores(
    df: DataFrame,
    site: str,
    key: str,
    event_ts: str,
    arrival_ts: str,
    clinical_cols: Sequence[str],
    number_cols: Sequence[str],
    flag_cols: Sequence[str],
    zero_cols: Sequence[str] = (),
    zero_text_cols: Sequence[str] = (),
    late_after_days: float = 7.0,
    scale: int = 6,
) -> DataFrame:
    """One score per site for following up on its data: the mean of four percentages, higher being worse.

    They are the values missing, the values that can't be parsed, the exact re-sends
    and the late arrivals. Sites with equal scores share a rank.
    """
    missing = missing_by_group(df, site, clinical_cols, zero_cols, zero_text_cols).groupBy(q(site)).agg(F.sum("missing").alias("_missing"))
    tests = unparsable_tests(df, number_cols, flag_cols)
    unparsable = df.groupBy(q(site)).agg(sum((F.count_if(bad) for bad in tests.values()), F.lit(0)).alias("_unparsable"))
    repeats = duplicate_report(df, site, key).select(q(site), "rows", "exact_repeats")
    late = late_arrivals(df, site, event_ts, arrival_ts, late_after_days).select(q(site), "late_rows")
    joined = repeats
    for other in (missing, unparsable, late):
        joined = join_null_safe(joined, other, [site])
    shares = {
        "missing_pct": F.col("_missing") * 100.0 / (len(clinical_cols) * F.col("rows")),
        "unparsable_pct": F.col("_unparsable") * 100.0 / (len(tests) * F.col("rows")),
        "repeat_pct": F.col("exact_repeats") * 100.0 / F.col("rows"),
        "late_pct": F.col("late_rows") * 100.0 / F.col("rows"),
    }
    scored = joined.select(q(site), "rows", *[value.alias(name) for name, value in shares.items()])
    score = round_half_up(sum(F.col(name) for name in shares) / len(shares), scale)
    # One row per site is left by now.
    return scored.withColumn("score", score).withColumn("follow_up_rank", F.rank().over(Window.orderBy(F.col("score").desc())))
