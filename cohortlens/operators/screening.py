"""Screening performance of the risk score, and distribution summaries of measures.

Calibration, ROC and AUC all start from one aggregate: positives and
negatives per score value. The score takes a handful of integer values, so
everything after that aggregate works on a table of at most that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import round_half_up
from cohortlens.operators.ordered import running_totals
from cohortlens.operators.reshape import long_form, q, rows_from_struct_array


def score_counts(df: DataFrame, score: str, target: str) -> DataFrame:
    """Per score value: rows, positives (target 1) and negatives (target 0)."""
    return df.groupBy(q(score)).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(q(target) == 1).alias("positives"),
        F.count_if(q(target) == 0).alias("negatives"),
    )


def calibration(df: DataFrame, score: str, target: str, scale: int = 2) -> DataFrame:
    """Observed positive rate per score value."""
    c = score_counts(df, score, target)
    return c.select(
        q(score),
        "total_count",
        F.col("positives").alias("disease_count"),
        round_half_up(F.col("positives") * 100.0 / F.col("total_count"), scale).alias("disease_rate_pct"),
    )


def roc_table(df: DataFrame, score: str, target: str, thresholds: Sequence[int], scale: int = 4) -> DataFrame:
    """Confusion counts, sensitivity and specificity at every threshold (flag: score >= t).

    The per-score counts are crossed with the threshold list (both a few rows).
    """
    counts = score_counts(df, score, target)
    spark = df.sparkSession
    cuts = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    grid = cuts.crossJoin(F.broadcast(counts))
    flagged = q(score) >= F.col("threshold")
    agg = grid.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("positives")).otherwise(0)).cast("bigint").alias("true_pos"),
        F.sum(F.when(flagged, F.col("negatives")).otherwise(0)).cast("bigint").alias("false_pos"),
        F.sum(F.when(~flagged, F.col("positives")).otherwise(0)).cast("bigint").alias("false_neg"),
        F.sum(F.when(~flagged, F.col("negatives")).otherwise(0)).cast("bigint").alias("true_neg"),
    )
    # A threshold with no scored rows at all still gets a row of zeros.
    agg = cuts.join(agg, "threshold", "left").na.fill(0, ["true_pos", "false_pos", "false_neg", "true_neg"])
    return agg.select(
        "threshold",
        "true_pos",
        "false_pos",
        "false_neg",
        "true_neg",
        round_half_up(F.try_divide(F.col("true_pos"), F.col("true_pos") + F.col("false_neg")), scale).alias("sensitivity"),
        round_half_up(F.try_divide(F.col("true_neg"), F.col("true_neg") + F.col("false_pos")), scale).alias("specificity"),
    ).orderBy("threshold")


def auc(df: DataFrame, score: str, target: str, scale: int = 6) -> DataFrame:
    """Area under the ROC curve of ``score``: P(score+ > score-) + P(tie) / 2.

    Computed from the per-score counts (Mann-Whitney form): each positive at
    score s beats the negatives below s and ties half of those at s. The
    running sum is a window over the few score values, not over rows.
    """
    counts = score_counts(df, score, target).where(q(score).isNotNull())
    below = F.sum("negatives").over(Window.orderBy(q(score)).rowsBetween(Window.unboundedPreceding, -1))
    terms = counts.withColumn("_below", F.coalesce(below, F.lit(0)))
    return terms.agg(
        F.sum("positives").cast("bigint").alias("positives"),
        F.sum("negatives").cast("bigint").alias("negatives"),
        F.sum(F.col("positives").cast("double") * (F.col("_below") + 0.5 * F.col("negatives"))).alias("_wins"),
    ).select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        round_half_up(
            F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / F.col("positives") / F.col("negatives")),
            scale,
        ).alias("auc"),
    )


def auc_by_group(df: DataFrame, group: str, score: str, target: str, work: str) -> DataFrame:
    """Per group, the area under the ROC curve of a score of any number of values: ``group, auc``.

    It is null where a group has one outcome only. Rows without a score are left
    out. ``work`` is a folder for the counts in the order of the score.
    """
    counts = df.where(q(score).isNotNull()).groupBy(q(group), q(score)).agg(
        F.count_if(q(target) == 1).alias("positives"), F.count_if(q(target) == 0).alias("negatives")
    )
    ranked = running_totals(counts, [group, score], ["negatives"], work)
    # Twice the wins, so that ties stay whole numbers. Negatives of earlier groups come off again below.
    whole = "decimal(38,0)"
    wins = F.col("positives").cast(whole) * (2 * F.col("negatives_before") + F.col("negatives")).cast(whole)
    totals = ranked.groupBy(q(group)).agg(
        F.sum("positives").alias("_p"), F.sum("negatives").alias("_n"), F.min("negatives_before").alias("_earlier"), F.sum(wins.cast(whole)).alias("_wins")
    )
    p, n = F.col("_p").cast(whole), F.col("_n").cast(whole)
    own = (F.col("_wins").cast(whole) - (2 * p * F.col("_earlier").cast(whole)).cast(whole)).cast("double")
    return totals.select(q(group), F.try_divide(own, 2 * F.col("_p").cast("double") * n.cast("double")).alias("auc"))


def equal_groups(df: DataFrame, score: str, target: str, groups: int, work: str) -> DataFrame:
    """Observed and predicted rates in ``groups`` groups of rows by ascending score, their sizes differing by one at most.

    ``work`` is a folder for the rows in the order of the score. Rows with one score
    may fall on either side of a cut.
    """
    rows = df.select(q(score).alias("p"), q(target).alias("y"), F.lit(1).cast("long").alias("row"), F.monotonically_increasing_id().alias("tie"))
    ranked = running_totals(rows, ["p", "tie"], ["row"], work)
    total = ranked.agg(F.count(F.lit(1)).alias("total"))
    placed = ranked.join(F.broadcast(total)).withColumn("decile", (F.floor(F.col("row_before") * groups / F.col("total")) + 1).cast("int"))
    return placed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("y") == 1).alias("disease_count"),
        (F.count_if(F.col("y") == 1) / F.count(F.lit(1))).alias("observed_rate"),
        F.avg("p").alias("mean_probability"),
        F.min("p").alias("min_probability"),
        F.max("p").alias("max_probability"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per column between its min and max, all bins listed.

    Value x goes to bin min(bins, floor((x - lo) / w) + 1) with w = (hi - lo) / bins,
    so the maximum lands in the last bin. A constant column has one bin; a
    column without values has none. The bounds, a row per column, are computed
    first and once; counting is a second pass over the values.
    """
    long = long_form(df, cols, value="value", value_type="double").where(F.col("value").isNotNull())
    bounds = long.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = df.sparkSession.createDataFrame(bounds.collect(), bounds.schema)
    w = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(F.broadcast(bounds), "variable").select(
        "variable",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.lit(bins), (F.floor((F.col("value") - F.col("lo")) / w) + 1).cast("int")))
        .alias("bin"),
    )
    counts = binned.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("rows"))
    all_bins = bounds.select(
        "variable",
        "lo",
        "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w)
    return all_bins.join(counts, ["variable", "bin"], "left").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per column from mergeable sketches (``percentile_approx``).

    The rank error is at most n / ``accuracy``; sketches merge in the partial
    aggregate, so no sort or shuffle of the values is needed.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    aggs = [
        F.percentile_approx(q(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("variable"), *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)])
        for i, c in enumerate(cols)
    ]
    return rows_from_struct_array(wide, structs)


def approx_distinct_by_group(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact rows and a HyperLogLog++ estimate of distinct non-null ``key``s.

    The estimate is capped at the row count it is drawn from.
    """
    return df.groupBy(q(group)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(q(key), rsd).alias("_est"),
    ).select(q(group), "rows", F.least(F.col("_est"), F.col("rows")).alias("patients"))
