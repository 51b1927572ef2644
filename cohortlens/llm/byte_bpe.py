"""Byte-level BPE encoding of whole documents, and decoding back to their bytes.

A text is first cut by a split pattern into pre-tokens, each of which is
encoded by itself. Texts longer than a chunk are cut into chunks that overlap.
Tasks pre-tokenise the chunks in parallel, each from a cold start. From the
first pre-token boundary that two neighbours agree on they agree on all later
ones, so the text is cut there and the pieces are encoded apart. Decoding
joins the bytes of the tokens.

A null text counts as empty and has no ids. Rows that repeat are encoded each
for itself, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.staging import staged

#: The split pattern that the rank files in the tokenizer folder are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


def read_ranks(path: str) -> bytes:
    """The rank file's content, to be sent to the tasks; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def chunk_text(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, int, str]]:
    """(start, overlap with the chunk before, overlap with the next, characters) of each chunk.

    A chunk ends past the end of a word, where every run of the pattern has a
    boundary, so that neighbours always find one in common. The next one starts a
    fixed overlap before that, however long the word was.
    """
    import regex

    start = before = 0
    while start + chunk < len(text):
        word_end = regex.search(r"\S[ \n]", text, pos=start + chunk + overlap)
        if word_end is None:
            break
        yield start, before, overlap, text[start : word_end.end()]
        start, before = word_end.end() - overlap, overlap
    yield start, before, 0, text[start:]


def boundaries(text: str, pattern: str) -> list[int]:
    """Where pre-tokens start, at places that do not follow white space.

    The pattern looks one character past white space, so only there does a
    text fall into the same pre-tokens when it is cut.
    """
    import regex

    starts = (m.start() for m in regex.finditer(pattern, text))
    return [b for b in starts if b and not text[b - 1].isspace()]


def _as_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32, copy=False)))


def _encode_column(table: DataFrame, text_col: str, ranks: bytes, pattern: str) -> DataFrame:
    """``table`` with its text column replaced by ``ids``."""
    sent = table.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in table.columns if c != text_col]

    def encode(batches):
        encoding = _encoding(sent.value, pattern)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = [encoding.encode_to_numpy(t, disallowed_special=()) if t else np.zeros(0, np.uint32) for t in part[text_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), _as_lists(ids)], names=[*kept, "ids"])

    schema = T.StructType([*(table.schema[c] for c in kept), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return table.select(*kept, text_col).mapInArrow(encode, schema)


def _encode_long(texts: DataFrame, ranks: bytes, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``texts`` (number, text) with texts longer than a chunk, as (number, ids)."""

    def cut(batches):
        for table in batches:
            for number, text in zip(table["number"], table["text"]):
                for start, before, after, part in chunk_text(text, chunk, overlap):
                    yield pd.DataFrame({"number": [number], "start": start, "before": before, "after": after, "text": part})

    def pre_tokenise(batches):
        for table in batches:
            head, tail = [], []
            for start, before, after, text in zip(table["start"], table["before"], table["after"], table["text"]):
                found = boundaries(text, pattern)
                head.append([start + b for b in found if b < before])
                tail.append([start + b for b in found if after and b >= len(text) - after])
            yield table.assign(head=head, tail=tail)

    chunks = texts.mapInPandas(cut, "number long, start long, before long, after long, text string")
    chunks = chunks.repartition("number", "start").mapInPandas(
        pre_tokenise, "number long, start long, before long, after long, text string, head array<long>, tail array<long>"
    )
    in_order = Window.partitionBy("number").orderBy("start")
    pieces = (
        chunks.withColumn("last", F.array_min(F.array_intersect("tail", F.lead("head").over(in_order))))
        .withColumn("first", F.lag("last").over(in_order))
        .withColumn("skip", F.when(F.col("first").isNull(), 0).otherwise(F.col("first") - F.col("start")).cast("int"))
        .withColumn("size", F.coalesce(F.col("last") - F.col("start") - F.col("skip"), F.length("text")).cast("int"))
        .select("number", "start", F.expr("substring(text, skip + 1, size)").alias("text"))
    )
    return (
        _encode_column(pieces, "text", ranks, pattern)
        .groupBy("number")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("start", "ids"))), lambda p: p["ids"])).alias("ids"))
    )


def encode(
    docs: DataFrame,
    ranks: bytes,
    keep: list[str],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """A row for each row of ``docs``: the columns in ``keep``, and ``ids``, the token ids of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("row"), text.alias("text"))
    short = _encode_column(rows.where(F.length("text") <= chunk), "text", ranks, pattern)
    # Numbers are written with the long texts, so that every later pass sees the same ones.
    long = staged(rows.where(F.length("text") > chunk).withColumn("number", F.monotonically_increasing_id()), "long-texts")
    found = _encode_long(long.select("number", "text"), ranks, pattern, chunk, overlap)
    joined = long.select("number", "row").join(found, "number").select("row", "ids")
    return short.select("row", "ids").unionByName(joined).select("row.*", "ids")


def decode(tokens: DataFrame, ranks: bytes, keep: list[str], ids_col: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns in ``keep``, and ``bytes``, the joined bytes of the tokens in ``ids_col``."""
    sent = tokens.sparkSession.sparkContext.broadcast(ranks)

    def join_bytes(batches):
        encoding = _encoding(sent.value, pattern)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                joined = [encoding.decode_bytes(ids or []) for ids in part["_ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(joined, pa.binary())], names=[*keep, "bytes"])

    schema = T.StructType([*(tokens.schema[c] for c in keep), T.StructField("bytes", T.BinaryType())])
    return tokens.select(*keep, F.col(ids_col).alias("_ids")).mapInArrow(join_bytes, schema)
