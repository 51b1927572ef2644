"""Positions in a global order, worked out without sorting a table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.reshape import q


def running_totals(df: DataFrame, order: Sequence[str], totals: Sequence[str], work: str) -> DataFrame:
    """``df`` with, for each column of ``totals``, ``<name>_before``: its sum over all rows before this one.

    The rows are dealt into ranges of the order and written to the folder ``work``.
    Each range is summed up by a task of its own, starting from the total of the
    ranges before it, of which there is one row each. Rows that are equal in
    ``order`` land in one range, so give it enough columns to tell rows apart.
    """
    ranges = df.repartitionByRange(*[q(c) for c in order]).withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(work)
    ranges = df.sparkSession.read.parquet(work)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(*[F.sum(q(c)).alias(f"_sum_{c}") for c in totals])
    starts = starts.select("_range", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_start_{c}") for c in totals])
    inside = Window.partitionBy("_range").orderBy(*[q(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranges.withColumns({f"_inside_{c}": F.coalesce(F.sum(q(c)).over(inside), F.lit(0)) for c in totals})
    joined = rows.join(F.broadcast(starts), "_range")
    return joined.select(*[q(c) for c in df.columns], *[(F.col(f"_start_{c}") + F.col(f"_inside_{c}")).alias(f"{c}_before") for c in totals])
