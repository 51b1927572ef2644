"""Texts told apart by compressed tries, one for each range of texts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import sent_if_small, staged

#: Characters of the first prefixes, and by how much they grow where too many texts share one.
PREFIX = 64
GROWTH = 8
#: Bytes of prefixes that may be sent to every task; more are joined by a shuffle.
SENT_BYTES = 64 << 20


class _Node:
    __slots__ = ("label", "edges", "least", "rows")

    def __init__(self, label: bytes):
        self.label = label
        self.edges: dict[int, _Node] = {}
        self.least: int | None = None
        self.rows: list[tuple] = []


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` shares with ``text`` from ``at`` on; the first is known to be equal."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        half = (low + high + 1) // 2
        if text.startswith(label[low:half], at + low):
            low = half
        else:
            high = half - 1
    return low


class TextTrie:
    """Whole texts in a trie whose edges hold all bytes up to the next fork.

    Where a text ends, the trie keeps its smallest id and the rows that have it.
    """

    def __init__(self):
        self._root = _Node(b"")
        self.size = 0

    def _end_of(self, text: bytes) -> _Node:
        node, at = self._root, 0
        while at < len(text):
            child = node.edges.get(text[at])
            if child is None:
                child = node.edges[text[at]] = _Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                shared = _shared(child.label, text, at)
                fork = node.edges[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.edges[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def add(self, text: bytes, number: int, row: tuple) -> list[tuple]:
        """Insert a row; returns the rows now known to repeat the text of a smaller id."""
        end = self._end_of(text)
        if end.least is None or number < end.least:
            larger, end.least, end.rows = end.rows, number, [row]
            return larger
        if number == end.least:
            end.rows.append(row)
            return []
        return [row]

    def firsts(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with the rows that have its smallest id, in the order of the texts' bytes."""
        stack = [(b"", self._root)]
        while stack:
            before, node = stack.pop()
            text = before + node.label
            for row in node.rows:
                yield text, row
            stack += [(text, node.edges[k]) for k in sorted(node.edges, reverse=True)]


def range_starts(docs: DataFrame, text_col: str, most_bytes: int) -> list[bytes]:
    """Prefixes at which ranges of texts start, so that each range has about ``most_bytes`` at most.

    Prefixes are as long as it takes: where different texts with one prefix come to
    more than that, they are counted again by a longer one. Only the range starts
    come to the driver, one for each ``most_bytes`` of the input.
    """
    texts, length, counted = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), PREFIX, []
    while True:
        prefix, code = F.substring("text", 1, length), F.xxhash64("text")
        sizes = texts.groupBy(prefix.alias("prefix")).agg(
            F.sum(F.octet_length("text")).alias("bytes"), (F.min(code) != F.max(code)).alias("differ")
        )
        sizes = staged(sizes, "prefix-sizes")
        large = F.col("differ") & (F.col("bytes") > most_bytes)
        counted.append(sizes.where(~large).select("prefix", "bytes"))
        if sizes.where(large).isEmpty():
            break
        # A character takes at most four bytes.
        shared = sent_if_small(sizes.where(large).select("prefix"), SENT_BYTES // (4 * length))
        texts = texts.join(shared, prefix == F.col("prefix"), "left_semi")
        length *= GROWTH
    prefixes = counted[0]
    for more in counted[1:]:
        prefixes = prefixes.unionByName(more)
    # Each task sums up one stretch of the ordered prefixes.
    stretches = prefixes.repartitionByRange("prefix").withColumn("stretch", F.spark_partition_id())
    before = Window.partitionBy("stretch").orderBy("prefix")
    filled = F.floor((F.sum("bytes").over(before) - F.col("bytes")) / most_bytes)
    starts = stretches.withColumn("range", filled).groupBy("stretch", "range").agg(F.min("prefix").alias("start"))
    return sorted(row["start"].encode() for row in starts.select("start").collect())


def range_of(text: bytes, starts: list[bytes]) -> int:
    """The number of the range that holds ``text``, below ``len(starts) + 1``."""
    return bisect_right(starts, text)
