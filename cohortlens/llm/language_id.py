"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams typical of it. The filters are
stored as slices: slot i holds a bit for each language, so a few look-ups give
all languages that contain an n-gram. A text's n-grams are looked up together;
a language's share of them, less what its filter would answer by chance, is its
score, and the highest score decides.

A null text, or one without letters, is ``und`` with score 0, and so is any text
when nothing was learned. Of languages with equal scores the first by name wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.staging import staged

UNDETERMINED = "und"
#: Bytes in an n-gram, slots of the filter and look-ups for an n-gram.
GRAM = 4
SLOTS = 1 << 18
HASHES = 3
#: A filter holds n-grams that make up this share of the language's text, and so no more than 100,000 of them.
LEAST_SHARE = 1e-5
#: An n-gram is typical of a language that uses it at least this often, compared with the one that uses it most.
TYPICAL = 0.5
_NO_LETTER = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: str) -> np.ndarray:
    """The n-grams of the lower-cased words of ``text``, each word between spaces, as numbers."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_NO_LETTER).split())
    if not words:
        return np.zeros(0, "<u4")
    words = b" " + words + b" " * (GRAM - 1)
    return np.ndarray(len(words) - GRAM + 1, "<u4", words, strides=(1,))


def _slots(found: np.ndarray) -> list[np.ndarray]:
    mixed = found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(64 - 18 * (i + 1))) % np.uint64(SLOTS) for i in range(HASHES)]


def typical_grams(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang`` and ``gram`` for the frequent n-grams typical of each language.

    All rows are counted, each task first by itself.
    """

    def count(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist())
            texts = batch["text"].to_pylist()
            for lang in np.unique(langs):
                found = np.sort(np.concatenate([grams(texts[i]) for i in np.flatnonzero(langs == lang)]))
                if len(found):
                    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                    counts = np.diff(np.append(first, len(found)))
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(first), "gram": found[first].astype(np.int64), "n": counts.astype(np.int64)}
                    )

    counts = staged(
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "language-grams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    return (
        counts.join(totals, "lang")
        .withColumn("share", F.col("n") / F.col("all"))
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= TYPICAL * F.col("most")))
        .select("lang", "gram")
    )


@dataclass
class LanguageFilter:
    """The sliced filters: eight languages to a byte, ``slices[i]`` for slot i."""

    languages: list[str]
    slices: np.ndarray

    @classmethod
    def build(cls, typical: list[tuple[str, int]]) -> LanguageFilter:
        languages = sorted({lang for lang, _ in typical})
        slices = np.zeros((SLOTS, -(-len(languages) // 8)), np.uint8)
        by_language: dict[str, list[int]] = {lang: [] for lang in languages}
        for lang, gram in typical:
            by_language[lang].append(gram)
        for i, lang in enumerate(languages):
            for slot in _slots(np.array(by_language[lang], "<u4")):
                slices[slot, i // 8] |= np.uint8(1 << i % 8)
        return cls(languages, slices)

    def chance(self) -> np.ndarray:
        """For each language, how often its filter claims an n-gram that it does not hold."""
        bits = np.unpackbits(self.slices, axis=1, bitorder="little")[:, : len(self.languages)]
        return bits.mean(axis=0) ** HASHES

    def scores(self, text: str, chance: np.ndarray) -> np.ndarray:
        """For each language, the corrected share of the text's n-grams that it holds."""
        found = grams(text)
        if not len(found):
            return np.zeros(len(self.languages))
        held = self.slices[_slots(found)[0]]
        for slot in _slots(found)[1:]:
            held &= self.slices[slot]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        hits = np.concatenate([np.bincount(held[:, b], minlength=256) @ bits for b in range(held.shape[1])])
        share = hits[: len(self.languages)] / len(found)
        return np.clip((share - chance) / (1 - chance), 0, 1)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """The filter for the languages in ``lang_col``; at most 100,000 n-grams of each come to the driver."""
    return LanguageFilter.build([tuple(r) for r in typical_grams(labelled, text_col, lang_col).collect()])


def predict(text: str | Column, model: LanguageFilter) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    chance = model.chance() if model.languages else None

    def best(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if t is None or chance is None or not (t.isascii() and t.isalpha() or any(map(str.isalpha, t))):
                out.append((UNDETERMINED, 0.0))
                continue
            scores = model.scores(t, chance)
            i = int(scores.argmax())
            out.append((model.languages[i], float(scores[i])))
        return pd.DataFrame(out, columns=["lang", "score"])

    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.pandas_udf(best, schema)(text)
