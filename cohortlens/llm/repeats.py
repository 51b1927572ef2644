"""Passages that repeat anywhere in a collection, found by suffix arrays and removed.

Every byte is removed that lies in a string of ``length`` bytes which also
starts somewhere else. Texts are bytes in UTF-8; strings never run across texts.

The smallest hash of a few bytes inside a string is its anchor. Equal strings
have equal anchors, so the strings of an anchor form a shard that can be judged
by itself, and anchors that occur once need no suffix array at all. Strings that
follow upon each other with one anchor are cut out as one piece. Near copies
share most pieces, and of equal pieces one goes into the suffix array. In a shard
the suffixes are sorted by prefix doubling: each round refines the groups that
are not told apart yet, until a group has ``length`` bytes in common. Where very
many strings have one anchor, as in near copies, it is lengthened to most of the
string, so that those which differ there part at once. A longer anchor that still
has too many is split; each part then lists a checksum of every distinct string
it holds, and strings listed by several parts are repeated too.

Texts that are equal are searched once and removed whole if long enough. A null
text counts as empty. Rows that repeat, ids included, are texts of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shingles import mixed, polynomial_sums, small_batches
from cohortlens.llm.staging import sent_if_small, staged

#: Bytes that an anchor is hashed from.
ANCHOR = 32
#: Bands of places in a string, each with a longer anchor of its own: all bytes that strings anchored in the band share.
BANDS = 4
#: Starts after which a run is cut where its anchor moves.
LONGEST_RUN = 8_192
#: Pieces of one anchor that are sorted together, and bytes in a suffix array: positions must fit 21 bits.
PART = 1_000
SUFFIXES = 1 << 21
#: Bytes of pieces in a shard, and of those sorted at a time unless one anchor has more.
SHARD_BYTES = 1_000_000
SORTED_BYTES = 600_000
#: Texts whose keys, and bytes of spans which, are sent to every task.
SENT_TEXTS = 300_000
SENT_BYTES = 24_000_000


def anchor_runs(data: list[bytes], length: int, longer: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: number of the text, first and last start in it, places of the anchor and its hash.

    Where equal anchors follow upon each other, as in a row of equal signs, the run goes on. With ``longer``, the
    anchors are lengthened as far as the strings of a band reach in common.
    """
    text = np.frombuffer(b"".join(data), np.uint8)
    ends = np.cumsum([len(d) for d in data])
    window = length - ANCHOR + 1
    if len(text) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = polynomial_sums(text)
    prints = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(text) - ANCHOR + 1])
    # The smallest hash in each window, the first of equals: hash in the high half, place in the low one.
    order = (prints & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(prints), dtype=np.uint64)
    order = np.append(order, np.full(-len(order) % window, np.uint64(2**64 - 1))).reshape(-1, window)
    ahead = np.minimum.accumulate(order, axis=1).ravel()
    back = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(text) - length + 1
    anchor = (np.minimum(back[:starts], ahead[window - 1 : window - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if longer:
        band = -(-window // BANDS)
        size = length - band + 1
        anchor -= (anchor - np.arange(starts)) // band * band
        prints = mixed((sums[size:] - sums[:-size]) * inverse[: len(text) - size + 1])
    owner = np.searchsorted(ends, np.arange(starts), side="right")
    begin = (ends - np.array([len(d) for d in data]))[owner]
    inside = np.arange(starts) + length <= ends[owner]
    differs = lambda x: np.append(True, x[1:] != x[:-1])
    apart = differs(owner) | differs(inside)
    moves = np.flatnonzero(apart | differs(anchor))
    hashes = prints[anchor[moves]]
    cut = np.flatnonzero(apart[moves] | differs(hashes) | differs((moves - begin[moves]) // LONGEST_RUN))
    first, places = moves[cut], np.diff(np.append(cut, len(moves)))
    last = np.append(first[1:], starts) - 1
    whole = inside[first]
    first, last, places, hashes = first[whole], last[whole], places[whole], hashes[cut[whole]]
    return owner[first], first - begin[first], last - begin[first], places, hashes.view(np.int64)


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, a number shared by the starts of equal strings of ``length`` bytes, or -1 if no other in ``starts`` is equal.

    Larsson-Sadakane refinement: the suffixes are sorted by five bytes, then
    each round sorts those still in a group by the group of the suffix that
    lies as far ahead as the depth reached. A sort key packs two groups and the
    position into 64 bits.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(5):
        key = (key << np.uint64(8)) | padded[i : i + size]
    low = np.uint64(SUFFIXES - 1)
    rank = np.zeros(size + length, np.uint64)
    at, depth = np.arange(size, dtype=np.uint64), 5
    packed = np.sort((key << np.uint64(21)) | at)
    base = np.zeros(size, np.uint64)
    while True:
        at, group = packed & low, packed >> np.uint64(21)
        new = np.append(True, group[1:] != group[:-1])
        head = np.flatnonzero(new)
        # A group is named by the place of its first member in the suffix array.
        old = base if depth == 5 else rank[at]
        within = np.arange(len(at)) - np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(at)), 0))
        member = np.repeat(head, np.diff(np.append(head, len(at))))
        rank[at] = old + within[member].astype(np.uint64)
        sizes = np.repeat(np.diff(np.append(head, len(at))), np.diff(np.append(head, len(at))))
        at = at[sizes > 1]
        if depth == length or not len(at):
            break
        step = min(depth, length - depth)
        packed = np.sort((rank[at] << np.uint64(42)) | (rank[at + np.uint64(step)] << np.uint64(21)) | at)
        depth += step
    same = np.full(size, -1)
    if len(at):
        # Only whole strings count: the others of a group may run over the end of their text.
        whole = np.zeros(size, bool)
        whole[starts] = True
        at = at[whole[at]]
        names, member, counts = np.unique(rank[at].astype(np.int64), return_inverse=True, return_counts=True)
        same[at] = np.where(counts[member] > 1, names[member], -1)
    return same[starts]


def _search_shard(length: int):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        """Runs of repeated strings (start of the first, end of the last), and one string of each kind in split anchors by checksum."""
        copied = shard[shard.duplicated("piece", keep=False)]
        out = [pd.DataFrame({"key": copied["key"], "start": copied["first"], "end": copied["first"] + copied["piece"].map(len), "print": None})]
        shard = shard.drop_duplicates("piece")
        # A piece without others of its anchor has nothing to repeat, unless the anchor recurs in it or has other parts.
        alone = ~shard.duplicated("anchor", keep=False) & (shard["places"] == 1) & (shard["parts"] == 1)
        shard = shard[~alone].sort_values(["anchor", "part"], ignore_index=True)
        sizes = shard["piece"].map(len).to_numpy(np.int64)
        group = (shard["anchor"].ne(shard["anchor"].shift()) | shard["part"].ne(shard["part"].shift())).cumsum().to_numpy()
        lo = 0
        while lo < len(shard):
            # Whole anchors only, one at least.
            hi = lo + int(np.searchsorted(np.cumsum(sizes[lo:]), SORTED_BYTES, side="right"))
            if hi < len(shard):
                hi = max(int(np.searchsorted(group, group[hi])), int(np.searchsorted(group, group[lo], side="right")))
            out.append(_search_pieces(shard.iloc[lo:hi], sizes[lo:hi], length))
            lo = hi
        return pd.concat(out)

    return search


def _search_pieces(pieces: pd.DataFrame, sizes: np.ndarray, length: int) -> pd.DataFrame:
    joined = b"".join(pieces["piece"])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + within
    same = equal_strings(np.frombuffer(joined, np.uint8), starts, length)
    repeated = same >= 0
    place = pieces["first"].to_numpy()[owner] + within
    keys = pieces["key"].to_numpy()
    joins = np.append(False, repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(repeated & ~joins)
    last = np.flatnonzero(repeated & ~np.append(joins[1:], False))
    found = pd.DataFrame({"key": keys[owner[first]], "start": place[first], "end": place[last] + length, "print": None})
    # Of equal strings the first stands for all: another part may hold the same string only once.
    distinct = ~repeated
    distinct[np.unique(same, return_index=True)[1]] = True
    listed = np.flatnonzero(distinct & (pieces["parts"].to_numpy()[owner] > 1))
    prints = [hashlib.blake2b(joined[s : s + length], digest_size=16).digest() for s in starts[listed].tolist()]
    strings = pd.DataFrame({"key": keys[owner[listed]], "start": place[listed], "end": place[listed] + length, "print": prints})
    return pd.concat([found, strings]) if len(strings) else found


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key`` and its ``spans``, in order and apart, for the rows (key, text) of distinct texts or copies of them."""

    def runs(batches):
        for batch in batches:
            data = [t.encode("utf-8", "replace") for t in batch["text"].to_pylist()]
            for part in small_batches(data):
                owner, *run = anchor_runs(data[part], length)
                keys = batch["key"].take(pa.array(owner + part.start))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, run)], names=["key", "first", "last", "places", "anchor"])

    def lengthen(batches):
        for table in batches:
            for key, text, own in zip(table["key"], table["text"], table["runs"]):
                data = text.encode("utf-8", "replace")
                begins = np.array([r["first"] for r in own])
                pieces = [data[r["first"] : r["last"] + length] for r in own]
                for part in small_batches(pieces):
                    owner, first, last, places, anchor = anchor_runs(pieces[part], length, longer=True)
                    begin = begins[part][owner]
                    yield pd.DataFrame({"key": key, "first": begin + first, "last": begin + last, "places": places, "anchor": anchor})

    found = staged(texts.mapInArrow(runs, "key binary, first long, last long, places long, anchor long").distinct(), "anchor-runs")
    size = F.sum(F.col("last") - F.col("first") + length)

    def shared(found: DataFrame, name: str) -> DataFrame:
        """Anchors with more than one place, and into how many parts their pieces go."""
        anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), size.alias("size"), F.sum("places").alias("all_places")).where("all_places > 1")
        return staged(anchors.select("anchor", F.ceil(F.greatest(F.col("n") / PART, F.col("size") * 2 / SUFFIXES)).alias("parts")), name)

    found = staged(found.join(shared(found, "shared-anchors"), "anchor"), "shared-runs")
    keys = staged(found.select("key").distinct(), "shared-keys")
    held = staged(texts.join(sent_if_small(keys, SENT_TEXTS), "key", "left_semi").dropDuplicates(["key"]), "shared-texts")
    crowded = found.where("parts > 1")
    if not crowded.isEmpty():
        lists = crowded.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        # A run takes 32 bytes, and at most 64 more with the key of its text.
        lists = F.broadcast(lists) if crowded.count() * 96 <= SENT_BYTES else lists
        apart = staged(held.join(lists, "key").mapInPandas(lengthen, found.drop("parts").select("key", "first", "last", "places", "anchor").schema), "longer-anchors")
        found = found.where("parts = 1").unionByName(apart.join(shared(apart, "shared-longer-anchors"), "anchor"))
    found = found.withColumn("part", F.pmod(F.xxhash64("key", "first"), F.col("parts")))
    lists = found.groupBy("key").agg(F.collect_list(F.struct("first", "last", "places", "anchor", "parts", "part")).alias("runs"))

    def cut(batches):
        for table in batches:
            for key, text, own in zip(table["key"], table["text"], table["runs"]):
                data = text.encode("utf-8", "replace")
                rows = [(key, r["first"], r["places"], r["anchor"], r["parts"], r["part"], data[r["first"] : r["last"] + length]) for r in own]
                yield pd.DataFrame(rows, columns=["key", "first", "places", "anchor", "parts", "part", "piece"])

    total = found.agg(size).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    pieces = held.join(lists, "key").mapInPandas(cut, "key binary, first long, places long, anchor long, parts long, part long, piece binary")
    searched = pieces.groupBy(F.pmod(F.xxhash64("anchor", "part"), F.lit(shards)).alias("shard")).applyInPandas(
        _search_shard(length), "key binary, start long, end long, print binary"
    )
    searched = staged(searched, "repeated-strings")
    listed = searched.where("print is not null")
    again = staged(listed.groupBy("print").count().where("count > 1").select("print"), "split-anchor-repeats")
    spans = searched.where("print is null").unionByName(listed.join(again, "print").select(*searched.columns))
    lists = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return lists.mapInPandas(_merge_spans, lists.schema)


def _merge_spans(batches):
    for table in batches:
        out = []
        for spans in table["spans"]:
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            out.append([{"start": a, "end": b} for a, b in merged])
        yield table.assign(spans=out)


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each row: ``n_bytes``, the removed ``spans`` (start, end), in order and apart, and the bytes ``kept``."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))
    copies = rows.where(F.octet_length("text") >= length).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    spans = _repeated_spans(rows.where(F.octet_length("text") >= length).select("key", "text"), length)
    marks = staged(spans.join(copies, "key", "full_outer").select("key", "spans", F.col("n").isNotNull().alias("whole")), "repeat-marks")

    def remove(batches):
        for table in batches:
            out = []
            for text, spans, whole in zip(table["text"], table["spans"], table["whole"]):
                data = text.encode("utf-8", "replace")
                merged = [(0, len(data))] if whole else [(s["start"], s["end"]) for s in ([] if spans is None else spans)]
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), [{"start": a, "end": b} for a, b in merged], kept))
            yield pd.concat([table[["id"]], pd.DataFrame(out, columns=["n_bytes", "spans", "kept"], index=table.index)], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    # An array of structs takes 32 bytes for each span.
    size = marks.agg(F.sum(F.lit(64) + 32 * F.coalesce(F.size("spans"), F.lit(0)))).first()[0] or 0
    marked = rows.join(F.broadcast(marks) if size <= SENT_BYTES else marks, "key", "left").select("id", "text", "spans", F.coalesce("whole", F.lit(False)).alias("whole"))
    removed = marked.mapInPandas(remove, f"id {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return removed.withColumnRenamed("id", id_col)
