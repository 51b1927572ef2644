"""How quality filters overlap, and what each removes in every order of applying them.

Filters that look at one text are plain functions of its bytes. One more fails a
document whose text a smaller id has too, anywhere in the table. Equal texts are
found by compressed tries: each task first tells apart the texts it reads, so a
text that a third of all rows share leaves it a few times at most; what is left
is dealt by ranges of texts, and a trie of each range finds the smallest ids.

From then on a document is no more than the letters of the filters it fails.
Documents with the same letters are counted together, and all orders are worked
out from those counts.

A null text counts as empty, a null language as an empty string, a missing label
as not set. Rows that repeat an id do not make each other repeats. A null id
counts as larger than any other. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import permutations
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_trie import TextTrie, range_of, range_starts

Filter = Callable[[bytes], bool]

#: Bytes of text that a task holds before it passes them on, and that a range of texts comes to.
HELD_BYTES = 16 << 20
RANGE_BYTES = 32 << 20
#: Stands in for a null id.
LAST_ID = 2**63 - 1
_CAPITALS = ascii_uppercase.encode()
#: Bytes of UTF-8 that continue a character.
_CONTINUED = bytes(range(0x80, 0xC0))


def _without(text: bytes, unwanted: bytes) -> int:
    return len(text.translate(None, unwanted))


def too_short(text: bytes, least_words: int = 200) -> bool:
    return len(text.split()) < least_words


def too_repetitive(text: bytes, least_percent: int = 50) -> bool:
    """Fewer than ``least_percent`` of the words are distinct."""
    words = text.split()
    return 100 * len(set(words)) < least_percent * len(words)


def too_many_capitals(text: bytes, most_percent: int = 3) -> bool:
    """Over ``most_percent`` of the characters are A to Z."""
    return 100 * (len(text) - _without(text, _CAPITALS)) > most_percent * _without(text, _CONTINUED)


def has_symbols(text: bytes, symbols: bytes = b"#$%&*|") -> bool:
    return _without(text, symbols) < len(text)


#: The letter of each filter.
FILTERS: dict[str, Filter] = {"A": too_short, "B": too_repetitive, "C": too_many_capitals, "D": has_symbols}
REPEATED = "E"

_DEALT = "id long, part string, fails string, text binary, range int"
_JUDGED = "id long, part string, fails string"


def _batch(columns: Iterable[list], types: Iterable[pa.DataType], names: Iterable[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def _dealt(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    types = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int32())
    return _batch(map(list, columns), types, ("id", "part", "fails", "text", "range"))


def _judge_texts(
    batches: Iterator[pa.RecordBatch], filters: dict[str, Filter], starts: list[bytes], repeated: str
) -> Iterator[pa.RecordBatch]:
    """The filters each row fails; its text goes along only while a smaller id may have it elsewhere."""
    trie, ranges = TextTrie(), len(starts) + 1

    def passed_on() -> pa.RecordBatch:
        return _dealt([(*row, text, range_of(text, starts)) for text, row in trie.firsts()])

    for batch in batches:
        known = []
        for number, part, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            fails = "".join(letter for letter, test in filters.items() if test(text))
            known += trie.add(text, number, (number, part, fails))
            if trie.size > HELD_BYTES:
                yield passed_on()
                trie = TextTrie()
        yield _dealt([(n, part, fails + repeated, None, n % ranges) for n, part, fails in known])
    yield passed_on()


def _judge_ranges(batches: Iterator[pa.RecordBatch], repeated: str) -> Iterator[pa.RecordBatch]:
    """The rows of whole ranges of texts, each repeat of a smaller id's text marked."""
    trie = TextTrie()

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        columns = map(list, zip(*rows)) if rows else [[], [], []]
        return _batch(columns, (pa.int64(), pa.string(), pa.string()), ("id", "part", "fails"))

    for batch in batches:
        done = []
        for number, part, fails, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if text is None:
                done.append((number, part, fails))
            else:
                done += [(n, p, f + repeated) for n, p, f in trie.add(text, number, (number, part, fails))]
        yield judged(done)
    yield judged([row for _, row in trie.firsts()])


def failed_filters(
    docs: DataFrame,
    filters: dict[str, Filter] = FILTERS,
    repeated: str = REPEATED,
    text_col: str = "text",
    id_col: str = "doc_id",
    part_col: str = "lang",
) -> DataFrame:
    """For every row: ``id``, ``part`` and ``fails``, the letters of the filters it fails in their order.

    ``repeated`` is the letter of the filter for texts that a smaller id has.
    """
    starts = range_starts(docs, text_col, RANGE_BYTES)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    dealt = rows.mapInArrow(partial(_judge_texts, filters=filters, starts=starts, repeated=repeated), _DEALT)
    ranges = dealt.repartitionById(len(starts) + 1, "range").drop("range")
    return ranges.mapInArrow(partial(_judge_ranges, repeated=repeated), _JUDGED)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: dict[str, Filter] = FILTERS,
    repeated: str = REPEATED,
    text_col: str = "text",
    id_col: str = "doc_id",
    part_col: str = "lang",
) -> DataFrame:
    """What each filter removes at each place, for every part of the documents and every order of the filters.

    ``labels`` says of some ids whether they are good (``quality`` = 1) or toxic
    (``toxic`` = 1). One row for each value of ``part_col``, ``filter_order`` and
    ``step``, with the documents that are still kept after the step, removed by it,
    ``redundant`` (they fail it, but are gone already), ``unique_fails`` (they fail
    no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``: what its filter removes in all orders together.
    """
    letters = "".join(filters) + repeated
    marked = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    alike = (
        failed_filters(docs, filters, repeated, text_col, id_col, part_col)
        .join(marked, "id", "left")
        .groupBy("part", "fails")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = alike.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    )
    # The step that removes them is the first whose filter they fail; null if there is none.
    gone = F.least(*[F.when(F.col("fails").contains(x), F.instr("filter_order", x)) for x in letters])
    steps = steps.withColumn("gone", gone).withColumn("letter", F.expr("substring(filter_order, step, 1)"))
    fails, step = F.expr("contains(fails, letter)"), F.col("step")

    def total(condition, count: str = "n"):
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    removed = F.col("gone") == step
    # Of m filters that a document fails, each comes first in one of m orders.
    share = F.expr(f"n * {math.factorial(len(letters))} div greatest(length(fails), 1)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("gone").isNull() | (F.col("gone") > step)).alias("kept"),
        total(removed).alias("removed"),
        total(fails & (F.col("gone") < step)).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"),
    )
