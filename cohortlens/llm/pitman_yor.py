"""Scoring texts with a hierarchical Pitman-Yor language model of words and their characters.

A text is its words, lower-cased from A to Z, and an end mark. A word is drawn
in the restaurant of the word before it (the end mark before the first one),
whose tables are customers of the restaurant of all words. New dishes of that
one come from a hierarchy of restaurants of characters: each byte is drawn in the restaurant of the bytes
before it, and a restaurant's tables are customers of its parent, the one with
a shorter context, which it shares with others. Gibbs sampling seats the
customers of every dish anew, given all others, and the predictive
probabilities of several samples are averaged. In the restaurant of all words a
known word has one table, as its spelling is too rare to be drawn again and
again; for the same reason spellings are left out while words are seated. A word that was never
seen is one event, whatever its spelling: half of the chance of a new dish is
kept for it. A score is the log10 probability of the whole text, from which
perplexity follows.

Texts are dealt into blocks. Each block lists the distinct words and n-grams it
holds, the corpus-wide counts and probabilities of those are joined to the
block, and its texts are scored with them, so no task needs the whole model.
Restaurants with contexts of up to one byte, 65,536 dishes at most, are seated
on the driver; the others in tasks, each with all restaurants that share the
last two bytes of their contexts. Restaurants of preceding words are seated in
tasks as well. One with very many dishes is split, and each part knows how many
tables the others had before.

A null text counts as empty and consists of the end mark. With nothing to learn
from, every token is unknown. Rows that repeat count and are scored each for
itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shingles import mixed, small_batches, word_hashes
from cohortlens.llm.staging import staged

#: Bytes in an n-gram; the last is the one drawn, the others are its context.
ORDER = 5
END = 10
DISCOUNT, STRENGTH = 0.7, 1.0
BURN_IN, SAMPLES = 5, 5
BLOCK_BYTES = 24_000_000
SHARD_GRAMS = 400_000
#: Dishes of one preceding word that are seated together.
PART_DISHES = 20_000
#: Keys of words have the highest bit set, those of word pairs only the next one, and n-grams neither.
WORD_BIT = np.uint64(1 << 63)
PAIR_BIT = np.uint64(1 << 62)
#: Stands for the share of a pair that occurs once.
SINGLE = -1.0
END_WORD = np.uint64((1 << 64) - 1)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts in a row, oldest byte first, and where those of each text begin."""
    lines = [b" ".join([*t.encode("utf-8", "replace").lower().split(), b"\n"]) for t in texts]
    start = bytes([END]) * (ORDER - 1)
    joined = np.frombuffer(start + start.join(lines), np.uint8).astype(np.uint64)
    sizes = np.array([len(x) for x in lines])
    grams = np.zeros(len(joined) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        grams = (grams << np.uint64(8)) | joined[i : i + len(grams)]
    # Between two texts lie the n-grams that would end in the start marks.
    at = np.cumsum(sizes) - sizes
    begins = at + np.arange(len(lines)) * (ORDER - 1)
    return grams[np.repeat(begins - at, sizes) + np.arange(sizes.sum())], at


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row, each text with its end mark, and where each text begins."""
    words, at = word_hashes(texts)
    return np.insert(words | WORD_BIT, at[1:], END_WORD), at[:-1] + np.arange(len(texts))


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the key of its pair with the word before, and that word."""
    before = np.append(END_WORD, words[:-1])
    return mixed(mixed(before) ^ words) & (PAIR_BIT - np.uint64(1)) | PAIR_BIT, before


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sums of their weights."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _needs(block: pd.DataFrame) -> pd.DataFrame:
    """All keys that the block's texts hold, with their counts in the texts to learn from."""
    keys, counts, pairs = [np.array([END_WORD])], [np.array([0])], [np.zeros((3, 0), np.uint64)]
    for learn, rows in block.groupby("learn"):
        texts = rows["text"].tolist()
        for part in small_batches(texts):
            words = _words(texts[part])[0]
            pair, before = _pairs(words)
            own, first = np.unique(pair, return_index=True)
            pairs.append(np.stack([own, before[first], words[first]]))
            for found in (_grams(texts[part])[0], words, pair):
                found, n = _distinct(found)
                keys.append(found)
                counts.append(n * int(learn))
    keys, counts = _counted(np.concatenate(keys), np.concatenate(counts))
    pair, before, words = np.concatenate(pairs, axis=1)
    members = np.zeros((2, len(keys)), np.uint64)
    members[:, np.searchsorted(keys, pair)] = before, words
    before, words = members.view(np.int64)
    return pd.DataFrame({"block": block["block"].iloc[0], "key": keys.view(np.int64), "n": counts, "before": before, "word": words})


def _group(keys: np.ndarray) -> np.ndarray:
    """Numbers of the distinct ``keys``, which are not sorted, for each of them."""
    return np.searchsorted(_distinct(keys)[0], keys)


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, draw: np.random.Generator, discount: float = DISCOUNT) -> np.ndarray:
    """Tables after seating the customers of each dish, given the tables of other dishes and the parent's probability.

    The first customers sit down one by one. Later ones come in groups of a
    sixteenth of those present, whose chances hardly differ.
    """
    tables, seated = np.minimum(customers, 1), 1
    active = np.flatnonzero(customers > seated)
    while len(active):
        group = max(1, seated // 16)
        size = np.minimum(group, customers[active] - seated)
        new = (STRENGTH + discount * (others[active] + tables[active])) * parent[active]
        tables[active] += draw.binomial(size, new / (new + seated - discount * tables[active]))
        seated += group
        active = active[customers[active] > seated]
    return tables


class Level:
    """All restaurants with contexts of one length: a row for each dish of each restaurant."""

    def __init__(self, keys: np.ndarray, width: int):
        self.mask = np.uint64((1 << 8 * width) - 1)
        self.keys = keys = _distinct(keys & self.mask)[0]
        self.restaurant = _group(keys >> np.uint64(8))
        self.tables = np.zeros(len(keys), np.int64)
        self.customers = np.zeros(len(keys), np.int64)

    def _total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.restaurant, values)[self.restaurant] if len(values) else values

    def reseat(self, parent: np.ndarray, draw: np.random.Generator) -> None:
        self.tables = seat(self.customers, self._total(self.tables) - self.tables, parent, draw)

    def predict(self, parent: np.ndarray) -> np.ndarray:
        new = STRENGTH + DISCOUNT * self._total(self.tables)
        return (self.customers - DISCOUNT * self.tables + new * parent) / (STRENGTH + self._total(self.customers))


def sample_levels(levels: list[Level], base: np.ndarray, seed: int) -> np.ndarray:
    """Averaged probabilities of the dishes in the last level; ``base`` has those of the first level's parents."""
    draw = np.random.default_rng(seed)
    up = [np.searchsorted(short.keys, long.keys & short.mask) for short, long in zip(levels, levels[1:])]
    for level in levels[:-1]:
        level.customers[:] = 0
    mean = np.zeros(len(levels[-1].keys))
    for i in range(len(levels) - 1, 0, -1):  # to begin with, every dish has one table
        levels[i].tables = np.minimum(levels[i].customers, 1)
        levels[i - 1].customers = np.bincount(up[i - 1], levels[i].tables, len(levels[i - 1].keys)).astype(np.int64)
    levels[0].tables = np.minimum(levels[0].customers, 1)
    for sweep in range(BURN_IN + SAMPLES):
        parents = [base]
        for i, level in enumerate(levels[:-1]):
            parents.append(level.predict(parents[i])[up[i]])
        for i in range(len(levels) - 1, -1, -1):
            levels[i].reseat(parents[i], draw)
            if i:
                levels[i - 1].customers = np.bincount(up[i - 1], levels[i].tables, len(levels[i - 1].keys)).astype(np.int64)
        if sweep >= BURN_IN:
            p = base
            for i, level in enumerate(levels):
                p = level.predict(p)
                if i < len(up):
                    p = p[up[i]]
            mean += p / SAMPLES
    return mean


def _levels(keys: np.ndarray, counts: np.ndarray, shortest: int, longest: int) -> list[Level]:
    levels = [Level(keys, width) for width in range(shortest, longest + 1)]
    levels[-1].customers = np.bincount(np.searchsorted(levels[-1].keys, keys), counts, len(levels[-1].keys)).astype(np.int64)
    return levels


def _sample_shard(short: np.ndarray | None):
    """Seats the restaurants with contexts of two bytes and more, under the probabilities ``short`` of two-byte keys."""

    def sample(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("key")
        keys = shard["key"].to_numpy().view(np.uint64)
        levels = _levels(keys, shard["n"].to_numpy(), 3, ORDER)
        pairs = (levels[0].keys & np.uint64(0xFFFF)).astype(np.int64)
        mean = sample_levels(levels, np.full(len(pairs), 1 / 256) if short is None else short[pairs], int(keys[0] % np.uint64(1 << 32)))
        if short is None:
            pairs, tables = _counted(pairs, levels[0].tables)
            return pd.DataFrame({"key": pairs, "value": tables.astype(float)})
        return pd.DataFrame({"key": keys.view(np.int64), "value": np.log10(mean)})

    return sample


def gram_scores(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its last byte after the others, for n-grams (key, n)."""
    shards = max(1, counts.count() // SHARD_GRAMS)
    dealt = counts.withColumn("shard", F.pmod(F.xxhash64(F.expr("shiftright(key, 8) & 65535")), F.lit(shards)))
    run = lambda short: dealt.groupBy("shard").applyInPandas(_sample_shard(short), "key long, value double")
    pairs = run(None).groupBy("key").agg(F.sum("value").alias("value")).toPandas()  # at most 65,536 rows
    every = np.arange(1 << 16, dtype=np.uint64)
    customers = np.zeros(1 << 16, np.int64)
    customers[pairs["key"].to_numpy(np.int64)] = pairs["value"].to_numpy(np.int64)
    levels = _levels(every, customers, 1, 2)
    return run(sample_levels(levels, np.full(256, 1 / 256), seed=1))


def _seat_pairs(discount: float):
    def sample(shard: pd.DataFrame) -> pd.DataFrame:
        """New tables of each pair, and the averaged share of its restaurant's customers that sit at them, less the discount."""
        shard = shard.sort_values("key", ignore_index=True)
        draw = np.random.default_rng(int(shard["key"].iloc[0]))
        restaurant = np.unique(shard["before"], return_inverse=True)[1]
        n, tables, parent = (shard[c].to_numpy() for c in ("n", "tables", "parent"))
        total = lambda: np.bincount(restaurant, tables)[restaurant]
        elsewhere = shard["all_tables"].to_numpy() - total()
        share = np.zeros(len(shard))
        for sweep in range(BURN_IN + SAMPLES):
            tables = seat(n, elsewhere + total() - tables, parent, draw, discount)
            if sweep >= BURN_IN:
                share += (n - discount * tables) / (STRENGTH + shard["customers"].to_numpy()) / SAMPLES
        return shard[["key", "before", "word", "n"]].assign(tables=tables, share=share)

    return sample


def seat_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Seats the word pairs (key, before, word, n) in the restaurants of ``before``.

    Gives the ``share`` of their restaurant for pairs that occur more than once,
    the tables ``served`` with each word, the ``rest`` of each restaurant that is
    left to new tables, and the discount, which follows from how many pairs occur
    once and twice. A pair that occurs once has one table whatever is drawn, so
    such pairs are only counted: the share of each is one less the discount, of
    all customers. The others are seated twice, the second time under the
    probabilities of words that the first tables give.
    """
    several, once, twice = pairs.agg(F.count_if(F.col("n") > 1), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    shards, discount = 1 + several // SHARD_GRAMS, (once + 1) / (once + 2 * twice + 2)
    single = F.col("n") == 1
    words = staged(pairs.where(single).groupBy("word").agg(F.count("*").alias("served")), "lm-single-pairs")
    restaurants = pairs.groupBy("before").agg(F.sum("n").alias("customers"), F.count_if(single).alias("singles"), F.count_if(~single).alias("dishes"))
    restaurants = staged(restaurants, "lm-restaurants")
    seated = pairs.where(~single).withColumn("tables", F.lit(1).cast("long"))

    def served_words() -> DataFrame:
        own = seated.groupBy("word").agg(F.sum("tables").alias("served"))
        return own.unionByName(words).groupBy("word").agg(F.sum("served").alias("served"))

    for name in ("lm-first-tables", "lm-tables"):
        served = served_words()
        every = served.agg(F.sum("served")).first()[0] or 0
        parents = served.select("word", ((F.col("served") - DISCOUNT) / (STRENGTH + every)).alias("parent"))
        tables = seated.groupBy("before").agg(F.sum("tables").alias("own_tables"))
        rooms = restaurants.join(tables, "before").withColumn("all_tables", F.col("singles") + F.col("own_tables"))
        part = F.pmod(F.xxhash64("word"), F.ceil(F.col("dishes") / PART_DISHES))
        dealt = seated.join(rooms, "before").join(parents, "word").withColumn("shard", F.pmod(F.xxhash64("before", part), F.lit(shards)))
        dealt = dealt.select("shard", "key", "before", "word", "n", "tables", "parent", "customers", "all_tables")
        seated = staged(
            dealt.groupBy("shard").applyInPandas(_seat_pairs(discount), "key long, before long, word long, n long, tables long, share double"), name
        )
    shares = seated.groupBy("before").agg(F.sum("share").alias("shares"))
    taken = F.coalesce("shares", F.lit(0.0)) + F.col("singles") * (1 - discount) / (STRENGTH + F.col("customers"))
    return seated.select("key", "share"), served_words(), restaurants.join(shares, "before", "left").select("before", (1 - taken).alias("rest")), discount


def _score_block(tokens: int, distinct: int, served_tokens: int, discount: float):
    base_scale = np.log10(float(tokens + distinct + 1))
    new = STRENGTH + DISCOUNT * distinct

    def score_part(texts: list[str], keys: np.ndarray, known: pd.DataFrame) -> pd.DataFrame:
        values, served, rest = (known[c].to_numpy() for c in ("value", "served", "rest"))
        grams, at = _grams(texts)
        letters = grams & np.uint64(0xFF)
        begins = np.append(True, letters[:-1] == 32)
        begins[at] = True
        spelling = np.add.reduceat(values[np.searchsorted(keys, grams)], np.flatnonzero(begins))
        words, at = _words(texts)
        place = np.searchsorted(keys, words)
        count = values[place]
        chance = np.where(count > 0, served[place] - DISCOUNT + new / 2 * 10**spelling, new / 2) / (STRENGTH + served_tokens)
        pairs, before = _pairs(words)
        place = np.searchsorted(keys, pairs) % len(keys)
        before = np.searchsorted(keys, before)
        # A word has as many customers in its restaurant as it has occurrences.
        share = np.where(values[place] == SINGLE, (1 - discount) / (STRENGTH + values[before]), values[place])
        chance = np.where(keys[place] == pairs, share, 0) + rest[before] * chance
        return pd.DataFrame(
            {
                "n_tokens": np.diff(np.append(at, len(count))),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), at),
                "base_score": np.add.reduceat(np.log10(count + 1) - base_scale, at),
                "score": np.add.reduceat(np.log10(chance), at),
            }
        )

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys = known["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, known = keys[order], known.iloc[order]
        texts = block["text"].tolist()
        parts = [score_part(texts[part], keys, known) for part in small_batches(texts)]
        if not parts:
            return pd.DataFrame(columns=["id", "learn", "n_tokens", "n_known", "base_score", "score"])
        return pd.concat([block[["id", "learn"]].reset_index(drop=True), pd.concat(parts, ignore_index=True)], axis=1)

    return score


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each row the model's ``score``, learned from the rows where ``learn`` is true.

    Beside it stand ``n_tokens`` (words and the end), ``n_known`` of them that
    the learned texts hold, ``train_tokens`` of those texts, and ``base_score``,
    the log10 probability by word frequencies with one added to each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    needs = rows.groupBy("block").applyInPandas(_needs, "block int, key long, n long, before long, word long")
    keys = needs.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"), F.max("before").alias("before"), F.max("word").alias("word"))
    pair = F.col("key") >= int(PAIR_BIT)
    # A pair may stand in texts to learn from of other blocks only; one that stands in none has no seat.
    keys = staged(keys.where(~pair | (F.col("n") > 0)), "lm-keys")
    total = keys.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = staged(gram_scores(keys.where((F.col("key") >= 0) & ~pair).select("key", "n")), "lm-grams")
    shares, served, rest, discount = seat_pairs(keys.where(pair).select("key", "before", "word", "n"))
    served, rest = staged(served.withColumnRenamed("word", "key"), "lm-served"), rest.withColumnRenamed("before", "key")
    known = keys.where("key < 0").join(served, "key", "left").join(rest, "key", "left")
    known = known.select("blocks", "key", F.col("n").cast("double").alias("value"), F.coalesce("served", F.lit(0)).alias("served"), F.coalesce("rest", F.lit(1.0)).alias("rest"))
    values = grams.unionByName(shares.withColumnRenamed("share", "value"))
    single = pair & (F.col("n") == 1)
    others = keys.where(~single).join(values, "key").select("blocks", "key", "value")
    others = others.unionByName(keys.where(single).select("blocks", "key", F.lit(SINGLE).alias("value")))
    known = known.unionByName(others.select("*", F.lit(0).cast("long").alias("served"), F.lit(1.0).alias("rest")))
    known = known.select(F.explode("blocks").alias("block"), "key", "value", "served", "rest")
    served_tokens = served.agg(F.coalesce(F.sum("served"), F.lit(0))).first()[0]
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        _score_block(*total, served_tokens, discount), f"id {id_type}, learn boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "learn", "n_tokens", "n_known", F.lit(total[0]).cast("long").alias("train_tokens"), "base_score", "score"
    )
