"""Working tables in the shared folder, which cut lineage between the passes of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import new_run_dir


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once below the session's shared folder and read it back.

    Later passes then read files that survive a lost executor instead of
    computing the rows again.
    """
    spark = table.sparkSession
    path = new_run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def sent_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """``table``, sent to every task in a join if it has few enough rows; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= most_rows else table
