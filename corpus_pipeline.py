"""From a crawl of documents to training tokens, as a row of stages.

Each stage takes all rows that the one before kept and is written as Parquet
before the next one reads it. An empty table passes through all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, exact_dedup, jaccard_join, language_id, source_mix
from cohortlens.llm.staging import staged
from cohortlens.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Prose in a learned language scores 0.5 and more; below this a text is in no language at all.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have."""
    found = language_id.predict("text", language_id.learn(docs))
    kept = docs.select(F.struct("*").alias("row"), "text").withColumn("found", found)
    return kept.where((F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed by weights 5, 2 and 1; a document comes up to three times."""
    return source_mix.mix(docs, [5.0, 2.0, 1.0])


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of each document."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    return byte_bpe.encode(docs, ranks, ["doc_id", "lang", "source"])


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
