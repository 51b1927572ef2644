"""Aggregations of the enriched table: descriptive statistics, frequencies and rates.

Each operator is one hash aggregate (partial on every task, final after the
shuffle), so a hot group such as one large site is absorbed by the partial
step and only one small row per task and group crosses the network. Several
columns are summarised from one scan, never by a union of per-column scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import round_half_up, utc_date
from cohortlens.operators.reshape import long_form, q, rows_from_struct_array


def descriptive_stats(df: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """A row per column: mean, sample standard deviation and variance, min and max.

    Over non-null values, rounded half-up; the spread is null below two values
    and everything is null without values. One aggregate for all columns.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.var_samp(x).alias(f"var_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("variable"),
            round_half_up(F.col(f"mean_{i}"), scale).alias("mean"),
            round_half_up(F.col(f"sd_{i}"), scale).alias("std_dev"),
            round_half_up(F.col(f"var_{i}"), scale).alias("variance"),
            round_half_up(F.col(f"min_{i}"), scale).alias("min"),
            round_half_up(F.col(f"max_{i}"), scale).alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_from_struct_array(wide, structs)


def frequencies(df: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """Count and percentage of all rows for every value of each column; null is a value.

    The total per variable is the sum of its counts, taken by a window over the
    already aggregated rows, so no second pass over the table is needed.
    """
    counts = long_form(df, cols).groupBy("variable", "category").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("variable"))
    return counts.select(
        "variable", "category", "count", round_half_up(F.col("count") * 100.0 / total, scale).alias("percentage")
    )


def _rate_aggs(target: str, score: str | None, count_name: str, scale: int) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        F.sum(q(target)).cast("bigint").alias("disease_count"),
        round_half_up(F.avg(q(target)) * 100.0, scale).alias("disease_rate_pct"),
    ]
    if score is not None:
        aggs.append(round_half_up(F.avg(q(score)), scale).alias("avg_risk_score"))
    return aggs


def outcome_rates(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    score: str | None = None,
    order: Sequence[str] | None = None,
    count_name: str = "total_count",
    scale: int = 2,
) -> DataFrame:
    """Per group: rows, positive rows, positive rate in percent and mean score.

    ``order`` lists group labels in report order for a single grouping column;
    otherwise groups are unsorted.
    """
    out = df.groupBy(*[q(b) for b in by]).agg(*_rate_aggs(target, score, count_name, scale))
    if order is not None:
        rank = F.array_position(F.array(*[F.lit(v) for v in order]), q(by[0]))
        out = out.orderBy(rank)
    return out


def group_means(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], names: Sequence[str], scale: int = 2
) -> DataFrame:
    """Per group: row count and the rounded mean of each measure's non-null values."""
    aggs = [F.count(F.lit(1)).alias("count")]
    aggs += [round_half_up(F.avg(q(m)), scale).alias(n) for m, n in zip(measures, names)]
    return df.groupBy(*[q(b) for b in by]).agg(*aggs)


def group_summary(df: DataFrame, target: str, measures: Sequence[str], names: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Per outcome value: count, rounded measure means, and a group label (0 then 1)."""
    out = group_means(df, [target], measures, names)
    return out.withColumn("group", F.when(q(target) == 0, F.lit(labels[0])).otherwise(F.lit(labels[1])))


def crosstab_rates(df: DataFrame, a: str, b: str, target: str, scale: int = 2) -> DataFrame:
    """Count and positive rate per observed ``(a, b)`` pair, long form, sorted by ``a, b``."""
    return (
        df.groupBy(q(a), q(b))
        .agg(
            F.count(F.lit(1)).alias("count"),
            round_half_up(F.avg(q(target)) * 100.0, scale).alias("disease_rate_pct"),
        )
        .orderBy(q(a), q(b))
    )


def rate_by_category(df: DataFrame, cols: Sequence[str], target: str, scale: int = 2) -> DataFrame:
    """Positive rate for every value of every column (booleans as ``true`` / ``false``)."""
    long = long_form(df, cols, keys=[target])
    return long.groupBy("variable", "category").agg(*_rate_aggs(target, None, "total_count", scale))


def yearly_trend(df: DataFrame, ts: str, target: str, score: str, age: str, scale: int = 2) -> DataFrame:
    """Per UTC calendar year of ``ts``: rows, positives, rate, mean score and mean age."""
    return (
        df.withColumn("exam_year", F.year(utc_date(q(ts))))
        .groupBy("exam_year")
        .agg(
            *_rate_aggs(target, score, "total_count", scale),
            round_half_up(F.avg(q(age)), scale).alias("avg_age"),
        )
    )


def standardised_rates(df: DataFrame, group: str, strata: Sequence[str], target: str) -> DataFrame:
    """Outcomes of each group next to those expected from the strata its rows belong to.

    Every row is expected to have the outcome at the rate of its stratum over all
    groups. ``disease_ratio`` is observed over expected, and ``standardised_rate_pct``
    that ratio of the overall rate. Rows are counted by group and stratum once;
    everything after works on those counts. A null group or stratum is a value.
    """
    cells = df.groupBy(q(group), *map(q, strata)).agg(F.count(F.lit(1)).alias("_n"), F.sum(q(target)).cast("bigint").alias("_y"))
    stratum = Window.partitionBy(*map(q, strata))
    expected = F.col("_n") * (F.sum("_y").over(stratum) / F.sum("_n").over(stratum))
    groups = cells.withColumn("_expected", expected).groupBy(q(group)).agg(
        F.sum("_n").alias("total_count"), F.sum("_y").alias("disease_count"), F.sum("_expected").alias("expected_count")
    )
    everywhere = Window.partitionBy()
    ratio = F.try_divide(F.col("disease_count").cast("double"), F.col("expected_count"))
    overall = F.sum("disease_count").over(everywhere) / F.sum("total_count").over(everywhere)
    return groups.select(
        q(group), "total_count", "disease_count", "expected_count", ratio.alias("disease_ratio"), (100 * ratio * overall).alias("standardised_rate_pct")
    )
