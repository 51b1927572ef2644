"""Exact text de-duplication that shuffles only texts that may repeat.

Pass one counts how many rows hit each slot of a hash table of bits and keeps
the slots hit more than once as a Bloom filter. Pass two tests every row
against that filter: a text whose slots are not all set occurs once, so its row
passes straight through; the remaining rows are grouped by the SHA-256 of the
normalised text. False positives of the filter cost a little shuffling and
never change the result.

Two texts are equal when they are identical after lower-casing A to Z. A null
text counts as empty. Of equal texts the row with the largest id stays; a null
id is smaller than any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

#: Bits in one row of the stored filter, the size ``bitmap_construct_agg`` builds.
BITMAP_BITS = 32768
#: Slots of the filter for each row, and the most slots there may be (128 MB of bits).
SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 30
HASHES = 2


def text_key(text: str | Column) -> Column:
    """SHA-256, in lower-case hex, of the text with A to Z lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


def _slots(key: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(slots)) for i in range(HASHES)]


def repeat_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The Bloom filter of keys that may occur more than once, and its number of slots.

    The filter has a row of 32,768 bits for each stretch of slots in which any
    is set; it takes 16 slots a row of the input and never over 128 MB.
    """
    rows = keys.count()
    slots = min(MAX_SLOTS, max(BITMAP_BITS, 1 << (SLOTS_PER_ROW * rows).bit_length()))
    hit = (
        keys.select(F.explode(F.array(*_slots(F.col(key), slots))).alias("slot"))
        .groupBy("slot")
        .count()
        .where(F.col("count") > 1)
    )
    bits = hit.groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("stretch")).agg(
        F.bitmap_construct_agg((F.col("slot") % BITMAP_BITS)).alias("bits")
    )
    return staged(bits, "repeat-filter"), slots


def _flagged(rows: DataFrame, key: str, bits: DataFrame, slots: int) -> DataFrame:
    """``rows`` with a boolean ``may_repeat``.

    Nothing is shuffled: the filter, which has a fixed largest size, goes to every task.
    """
    set_bits = F.lit(True)
    for i, slot in enumerate(_slots(F.col(key), slots)):
        part = F.broadcast(bits.select(F.col("stretch").alias(f"stretch{i}"), F.col("bits").alias(f"bits{i}")))
        rows = rows.withColumn(f"slot{i}", slot).join(part, F.expr(f"slot{i} div {BITMAP_BITS} = stretch{i}"), "left")
        at = f"cast(slot{i} % {BITMAP_BITS} as int)"
        byte = f"cast(conv(hex(substring(bits{i}, {at} div 8 + 1, 1)), 16, 10) as int)"
        set_bits = set_bits & F.expr(f"({byte} & shiftleft(1, {at} % 8)) != 0")
    return rows.withColumn("may_repeat", F.coalesce(set_bits, F.lit(False)))


def repeat_groups(keys: DataFrame, key: str, id_col: str, bits: DataFrame, slots: int) -> DataFrame:
    """One row for each key that does occur more than once.

    ``keep_id`` is its largest id, ``group_size`` its number of rows and
    ``keep_rows`` how many of those carry ``keep_id``. Counts are taken in two
    steps, each with a partial step before its shuffle, so a text that a third
    of all rows share is reduced first.
    """
    return (
        _flagged(keys, key, bits, slots)
        .where("may_repeat")
        .groupBy(key, id_col)
        .agg(F.count("*").alias("rows"))
        .groupBy(key)
        .agg(
            F.max(id_col).alias("keep_id"),
            F.sum("rows").alias("group_size"),
            F.coalesce(F.max_by("rows", id_col), F.max("rows")).alias("keep_rows"),
        )
        .where("group_size > 1")
    )


def mark_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the row that stays, the row itself where its text
    occurs once. Rows that repeat both id and text share one decision. An empty
    table gives an empty result; other columns are not read.
    """
    keys = staged(docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key")), "text-keys")
    bits, slots = repeat_filter(keys, "key")
    # Read from files, both sides of the join below are plain shuffles, which Spark can split where a key is hot.
    groups = staged(repeat_groups(keys, "key", "id", bits, slots), "repeated-texts")
    rows = _flagged(keys, "key", bits, slots)
    once = rows.where("not may_repeat").select("id", "key", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    again = rows.where("may_repeat").join(groups, "key", "left")
    found = F.col("group_size").isNotNull()
    again = again.select(
        "id",
        "key",
        F.when(found, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
    return once.unionByName(again).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("key").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row for each text.

    Only rows whose text may repeat are shuffled. Where several rows repeat both
    id and text, one of them stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(text_col).alias("key"))
    keys = staged(rows.select("id", "key"), "text-keys")
    bits, slots = repeat_filter(keys, "key")
    groups = staged(repeat_groups(keys, "key", "id", bits, slots), "repeated-texts")
    rows = _flagged(rows, "key", bits, slots)
    again = rows.where("may_repeat").join(groups, "key", "left").where("group_size is null or id <=> keep_id")
    kept = rows.where("not may_repeat").select("row").unionByName(again.where("coalesce(keep_rows, 1) = 1").select("row"))
    if not groups.where("keep_rows > 1").isEmpty():
        kept = kept.unionByName(again.where("keep_rows > 1").dropDuplicates(["key"]).select("row"))
    return kept.select("row.*")
