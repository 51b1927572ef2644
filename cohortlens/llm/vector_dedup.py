"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates make a balanced binary code. The code is cut into substrings, each
the key of one hash table, and vectors that agree on a substring are compared
by their true cosine. The substrings grow with the logarithm of the table, so
buckets stay small, and there are as many of them as find the share ``recall``
of the pairs at the threshold. A bucket that is large all the same is cut into
blocks, and every two of its blocks are compared apart.

Vectors of each length have codes and tables of their own. Equal vectors are
compared once. Vectors that are null, zero, or hold a null or non-finite component
are linked with nothing. Rows that repeat an id are vectors of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.staging import staged

#: Vectors of each length from which its rotations are learned, taken by the hash of their ids.
LEARN_ROWS = 10_000
#: Vectors in a block, the part of a bucket that one comparison holds.
BLOCK = 2_000


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    """The vectors in double precision, each scaled to length one."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """The rotation that brings the sample closest to the corners of a cube (iterative quantisation)."""
    width = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(rounds):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def table_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits in a substring and number of hash tables.

    A bit differs between two vectors as often as a random plane parts them.
    """
    bits = max(8, math.ceil(math.log2(max(rows, 2))) - 8)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


@dataclass(frozen=True)
class Coder:
    """Turns vectors of one length into their keys, one for each hash table.

    The planes that part the vectors go through the origin, not through their
    centre: whether two are parted then depends on their angle, also where most
    vectors are alike.
    """

    bits: int
    tables: int
    turns: np.ndarray

    @classmethod
    def learned(cls, sample: np.ndarray, rows: int, threshold: float, recall: float) -> Coder:
        """Rotations for a table of ``rows`` vectors, learned from unit vectors of it."""
        bits, tables = table_plan(rows, threshold, recall)
        turns = [learn_rotation(sample, seed) for seed in range(-(-bits * tables // sample.shape[1]))]
        return cls(bits, tables, np.hstack(turns)[:, : bits * tables])

    def keys(self, vectors) -> np.ndarray:
        signs = unit_rows(vectors) @ self.turns >= 0
        return signs.reshape(len(signs), self.tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))


def _link_block(threshold: float):
    def link(block: pd.DataFrame) -> pd.DataFrame:
        """How many vectors each one links with, and the smallest id it is connected with inside the block."""
        table, one, two = (int(block[c].iloc[0]) for c in ("table", "one", "two"))
        ids, copies, rows = block["id"].to_numpy(), block["copies"].to_numpy(), unit_rows(block["vector"])
        keys = np.stack(block["keys"].to_numpy())
        linked = rows @ rows.T >= threshold
        np.fill_diagonal(linked, False)
        for earlier in range(table):  # a pair counts in the first table that brings it together
            linked &= keys[:, earlier, None] != keys[None, :, earlier]
        if one != two:
            own = block["part"].to_numpy()
            linked &= own[:, None] != own[None, :]
        n = linked @ copies
        found = np.flatnonzero(n)
        linked, root = linked[np.ix_(found, found)], ids[found]
        while len(found):
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pd.DataFrame({"id": ids[found], "n_links": n[found], "root": root})

    return link


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row: ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``, true for that one."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    distinct = rows.where(usable("vector")).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("width", F.size("vector")), "distinct-vectors")
    by_hash = Window.partitionBy("width").orderBy(F.xxhash64("first"), "first")
    sample = distinct.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= LEARN_ROWS).select("width", "vector").toPandas()
    sizes = {r["width"]: r["count"] for r in distinct.groupBy("width").count().collect()}
    coders = {
        width: Coder.learned(unit_rows(part["vector"]), sizes[width], threshold, recall) for width, part in sample.groupby("width")
    }

    def code(batches):
        for batch in batches:
            for width, part in batch.groupby("width"):
                yield part.assign(keys=list(coders[width].keys(part["vector"])))

    kind = distinct.schema["vector"].dataType.simpleString()
    coded = distinct.select(F.col("first").alias("id"), "copies", "width", "vector").mapInPandas(
        code, f"id long, copies long, width int, vector {kind}, keys array<long>"
    )
    placed = staged(coded, "vector-codes").select("*", F.posexplode("keys").alias("table", "key"))
    large = staged(placed.groupBy("width", "table", "key").count().where(F.col("count") > BLOCK), "large-buckets")
    placed = (
        placed.join(large, ["width", "table", "key"], "left")
        .withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
    )
    found = staged(
        placed.select("id", "copies", "width", "vector", "keys", "table", "key", "part", "one", "two")
        .groupBy("width", "table", "key", "one", "two")
        .applyInPandas(_link_block(threshold), "id long, n_links long, root long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = staged(
        distinct.join(links.withColumnRenamed("id", "first"), "first", "left")
        .join(components.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        ),
        "linked-vectors",
    )
    fitting = rows.where(usable("vector")).join(known, "vector").select("id", "n_links", "component_id")
    others = rows.where(~usable("vector")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return fitting.unionByName(others).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
