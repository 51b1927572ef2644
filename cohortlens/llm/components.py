"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """For each ``a`` the smallest ``b``; written, so that Spark can split a join with a node of very many edges."""
    return staged(edges.groupBy("a").agg(F.min("b").alias("least")), "component-least")


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every id in ``edges`` (a, b).

    Stars contract in turns: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until all edges lead to the
    smallest of their component. Rounds grow with the logarithm of the longest
    path; each is written to the shared folder, and nothing but a checksum
    comes to the driver.
    """
    edges = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges"
    )
    before = _summary(edges)  # stars to begin with take one round
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = staged(larger.distinct(), "component-edges")
        least = _nearest(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        now = _summary(edges)
        if now == before:
            break
        before = now
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id").unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
