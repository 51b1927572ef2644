"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined exactly.

Regions of the space of shingle sets are formed around single shingles. Two
sets as alike as the threshold differ in few elements, so by the order of their
hashes they have a shingle in common among the first ``window`` of each; a set
lies in the regions of those shingles. The join then runs in two rounds:

1. In each region every set is compared with the pivot, the set with the largest
   share of common shingles: the one that edited copies were made from has more than
   they do. That links nearly all members of a group of copies, at a cost that grows
   with the group and not with its pairs.
2. Regions whose sets are all linked by now are done. In the others, sets not
   yet linked with each other are compared by their parity maps, which bound the
   distance from below, and the pairs left by their texts.

A passage that very many documents quote would make large regions of unrelated
sets. The order therefore puts common shingles last, behind those that few
texts have. Any order gives the same result, as long as all sets follow it.

Sets that are equal count once from the start. A null or empty text has no
shingles and is linked with nothing; rows that repeat an id count as one
document if their texts are equal, and as linked if not. An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.shingles import mixed, shingle_sets, small_batches
from cohortlens.llm.staging import sent_if_small, staged

#: Sets in a block of a region; every two blocks of a large region are compared apart.
BLOCK = 2_000
#: Ids up to this number (64 MB) are sent to every task; more are joined by a shuffle.
SENT_IDS = 4_000_000
#: Shingles that a task counts together, to find those that several texts share.
COUNTED_SHINGLES = 1_000_000
#: Characters of text that a task cuts into shingles at a time.
SHINGLED_CHARS = 1_000_000
#: Pairs whose texts a task holds at a time.
COMPARED_PAIRS = 100
#: Bits of the set of common shingles, 8 MB, of which a quarter may be set.
COMMON_BITS, BITMAP_BITS = 1 << 26, 32768


def window(size: int, percent: int) -> int:
    """How many shingles of a set of ``size``, in order, are sure to hold one in common with any set as alike."""
    return size - -(-size * percent // 100) + 1


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """64-bit words with a bit flipped for each shingle: sets whose maps differ in d bits differ in d shingles or more.

    There are about twice as many bits as shingles; folding a map in half gives
    the map of half the size.
    """
    words = max(4, 1 << int(len(shingles) * 2 // 64).bit_length())
    flips = np.bincount((mixed(shingles) % np.uint64(words * 64)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """A bit for each hash modulo ``COMMON_BITS``, set for the shingles that most texts share.

    All shingles are counted, a million at a time, and those that several
    texts have are summed. The least count for a bit is the power of two at
    which they fit.
    """

    def count(batches):
        held: list[np.ndarray] = []

        def shared() -> pa.RecordBatch:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            n = np.diff(np.append(first, len(found)))
            slots = (found[first[n > 1]] % np.uint64(COMMON_BITS)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n[n > 1].astype(np.int64))], names=["slot", "n"])

        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in small_batches(texts, SHINGLED_CHARS):
                held += shingle_sets([t or "" for t in texts[part]])
                if sum(map(len, held)) >= COUNTED_SHINGLES:
                    yield shared()
                    held.clear()
        yield shared()

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.floor(F.log2(F.sum("n"))).alias("level"))
    counts = staged(counts, "jaccard-common")
    left, least = COMMON_BITS // 4, 64
    for level, slots in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 64 rows
        left -= slots
        if left < 0:
            break
        least = level
    stretches = counts.where(F.col("level") >= least).groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("stretch"))
    bits = np.zeros((COMMON_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in stretches.agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")).collect():  # at most 2,048 rows of 4 kB
        bits[row["stretch"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def is_common(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the shingles most texts share."""
    slot = shingles % np.uint64(COMMON_BITS)
    return (common[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def first_shingles(shingles: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    """The shingles by whose regions a set meets all sets as alike: those that are not ``shared`` come first."""
    return np.concatenate([shingles[~shared], shingles[shared]])[: window(len(shingles), percent)]


def pivot_rank(number: int | None, shared: np.ndarray) -> int:
    """Least for the set to be the pivot: by the share of common shingles in thousandths, then by id."""
    return (1000 - 1000 * int(shared.sum()) // max(len(shared), 1) << 40) | ((number or 0) & (1 << 40) - 1)


def _signatures(docs: DataFrame, percent: int) -> DataFrame:
    """For each row (id, text): size and two checksums of its set, its first shingles, its rank as a pivot and its parity map."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def sign(batches):
        for batch in batches:
            ids, texts = batch["id"], batch["text"].to_pylist()
            for part in small_batches(texts, SHINGLED_CHARS):
                sets = list(shingle_sets([t or "" for t in texts[part]]))
                shared = [is_common(s, common.value) for s in sets]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": ids[part],
                        "size": pa.array([len(s) for s in sets], pa.int64()),
                        "sum": pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                        "xor": pa.array([int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                        "first": pa.array([first_shingles(s, c, percent).view(np.int64) if len(s) else [] for s, c in zip(sets, shared)], pa.list_(pa.int64())),
                        "rank": pa.array([pivot_rank(i, c) for i, c in zip(ids[part].to_pylist(), shared)], pa.int64()),
                        "parity": pa.array([parity_map(s).tobytes() for s in sets], pa.binary()),
                    }
                )

    return docs.mapInArrow(sign, "id long, size long, sum long, xor long, first array<long>, rank long, parity binary")


def _alike(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose texts are as alike as ``percent`` says."""
    pairs = staged(pairs.distinct(), "jaccard-pairs")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "jaccard-ids")
    texts = staged(docs.join(sent_if_small(ids, SENT_IDS), "id", "left_semi").dropDuplicates(["id"]), "jaccard-texts")

    def compare(batches):
        for batch in batches:
            alike = np.zeros(batch.num_rows, bool)
            for start in range(0, batch.num_rows, COMPARED_PAIRS):
                part = batch.slice(start, COMPARED_PAIRS)
                # A text that comes in many pairs, as a pivot does, is cut into shingles once.
                texts = list(dict.fromkeys(part["text_a"].to_pylist() + part["text_b"].to_pylist()))
                sets = {}
                for few in small_batches(texts, SHINGLED_CHARS):
                    sets.update(zip(texts[few], shingle_sets(texts[few])))
                for i, (a, b) in enumerate(zip(part["text_a"].to_pylist(), part["text_b"].to_pylist()), start):
                    a, b = sets[a], sets[b]
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    alike[i] = common > 0 and 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return staged(pairs.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long"), "jaccard-links")


def _differ(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """In how many bits each map on the left, all of one size, differs from each on the right, of that size or twice it."""
    left = np.frombuffer(b"".join(left), np.uint64).reshape(len(left), -1)
    words = left.shape[1]
    folded = np.empty((len(right), words), np.uint64)
    for i, m in enumerate(right):
        m = np.frombuffer(m, np.uint64)
        while len(m) > words:
            m = m[: len(m) // 2] ^ m[len(m) // 2 :]
        folded[i] = m
    differ = np.zeros((len(left), len(right)), np.int32)
    for w in range(words):
        differ += np.bitwise_count(left[:, w, None] ^ folded[None, :, w])
    return differ


def _near_by_parity(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) that may be as alike as ``percent`` says, by sizes and parity maps."""

    def compare(batches):
        for table in batches:
            may = []
            for size_a, size_b, map_a, map_b in zip(table["size_a"], table["size_b"], table["map_a"], table["map_b"]):
                small, large = sorted((map_a, map_b), key=len)
                near = 100 * min(size_a, size_b) >= percent * max(size_a, size_b)
                may.append(near and _differ([small], [large])[0, 0] * (100 + percent) <= (size_a + size_b) * (100 - percent))
            yield table.loc[np.array(may, bool), ["a", "b"]]

    a = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("parity").alias("map_a"))
    b = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("parity").alias("map_b"))
    return pairs.distinct().join(a, "a").join(b, "b").mapInPandas(compare, "a long, b long")


def _open_pairs(percent: int):
    def in_region(size, group, part, ids, maps, across) -> list[np.ndarray]:
        widths = np.array([len(m) for m in maps])
        found, lo = [], 0
        while lo < len(ids):
            end = min(lo + 256, int(np.searchsorted(widths, widths[lo], side="right")))
            # Larger sets are in question up to the size that the threshold allows.
            hi = int(np.searchsorted(size, size[end - 1] * 100 // percent, side="right"))
            total = size[lo:end, None] + size[None, lo:hi]
            may = group[lo:end, None] != group[None, lo:hi]
            may &= np.arange(lo, end)[:, None] < np.arange(lo, hi)[None, :]
            if across:
                may &= part[lo:end, None] != part[None, lo:hi]
            if may.any():
                may &= _differ(maps[lo:end], maps[lo:hi]) * (100 + percent) <= total * (100 - percent)
                a, b = np.nonzero(may)
                found.append(np.sort(np.stack([ids[a + lo], ids[b + lo]], axis=1), axis=1))
            lo = end
        return found

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Pairs in each region of the block that are not linked yet and may be as alike as ``percent`` says."""
        block = block.sort_values(["shingle", "size"], ignore_index=True)
        across = block["one"].iloc[0] != block["two"].iloc[0]
        columns = [block[c].to_numpy() for c in ("size", "group", "part", "id")]
        maps, shingle = block["parity"].tolist(), block["shingle"].to_numpy()
        edges = [0, *(np.flatnonzero(shingle[1:] != shingle[:-1]) + 1).tolist(), len(block)]
        found = [np.zeros((0, 2), np.int64)]
        for lo, hi in zip(edges, edges[1:]):
            found += in_region(*(c[lo:hi] for c in columns), maps[lo:hi], across)
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    return compare


def near_duplicate_groups(docs: DataFrame, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each row: ``n_shingles`` and ``component_id``, the smallest id reachable by links, itself included."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(docs, percent), "jaccard-signatures")
    classes = staged(signed.where("size > 0").groupBy("size", "sum", "xor").agg(F.min("id").alias("least")), "jaccard-classes")
    one_each = signed.join(classes.select(F.col("least").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])

    placed = staged(one_each.select("id", "rank", F.explode("first").alias("shingle")), "jaccard-regions")
    regions = placed.groupBy("shingle").agg(F.min_by("id", "rank").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    placed = staged(placed.drop("rank").join(staged(regions, "jaccard-pivots"), "shingle"), "jaccard-shared-regions")

    equal = signed.join(classes, ["size", "sum", "xor"]).select(F.col("id").alias("a"), F.col("least").alias("b")).where("a <> b")
    links = staged(equal, "jaccard-equal")
    near_pivot = placed.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    links = links.unionByName(_alike(_near_by_parity(near_pivot, one_each, percent), docs, percent))

    groups = staged(connected_components(links), "jaccard-groups")
    grouped = placed.join(groups, "id", "left").select("shingle", "id", F.coalesce("component", "id").alias("group"))
    grouped = staged(grouped, "jaccard-grouped")
    still_open = (
        grouped.groupBy("shingle")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("id") % (1 << 40)).alias("members"))
        .where("low < high")
        .groupBy("low", "high", "n", "members")  # regions with the same sets are compared once
        .agg(F.min("shingle").alias("shingle"))
    )
    still_open = staged(still_open.select("shingle", "n"), "jaccard-open")
    batches = max(1, (still_open.agg(F.sum("n")).first()[0] or 0) // BLOCK)
    blocks = (
        grouped.join(still_open, "shingle")
        .join(one_each.select("id", "size", "parity"), "id")
        .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
        .withColumn("batch", F.pmod("shingle", F.lit(batches)))
        .drop("n", "parts", "other")
    )
    pairs = blocks.groupBy("batch", "one", "two").applyInPandas(_open_pairs(percent), "a long, b long")
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(_alike(pairs, docs, percent))
    groups = staged(connected_components(links), "jaccard-groups")
    return signed.select("id", "size").join(groups, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, percent, text_col, id_col).where(F.col("component_id") != F.col(id_col))
    return docs.join(sent_if_small(staged(groups.select(id_col), "near-duplicates"), SENT_IDS), id_col, "left_anti").select(docs.columns)
