"""Token ids of whole documents in Parquet files that can be read in part.

The files hold the documents in ascending order of their ids, a range of ids to
a file, with one row for each document: its id, its number of tokens, the
number of tokens before it in the file and the token ids themselves as a list.
Ids take few distinct values, so they are dictionary-encoded; the counts and
offsets are delta-encoded. Row groups are small and carry page indexes, so a
reader that wants some documents, or the counts alone, reads those pages only.
``read_tokens`` adds each document's place among all tokens.

A null text counts as empty and holds the end id alone. Rows with equal ids lie
side by side in order of their text. An empty table gives empty files.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.shingles import small_batches

#: Writer settings: 32 MB row groups, 256 kB pages, delta encoding where there is no dictionary.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "compression": "zstd",
}
#: Distinct words whose ids a task remembers, and words that the tokenizer gets at a time.
CACHED_WORDS = 600_000
NEW_WORDS = 500
#: Bytes of text encoded at a time.
BATCH_BYTES = 4_000_000


def _table(*members: int) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(members)] = True
    return held


SPACES = _table(*b"\t\n\v\f\r ")
LETTERS = _table(*b"abcdefghijklmnopqrstuvwxyz")
#: Second bytes of the letters from A with grave to y with diaeresis; the signs for times and divided by lie between them.
ACCENTED = _table(*(set(range(0x80, 0xC0)) - {0x97, 0xB7}))
#: Marks that can end a word. An apostrophe may belong to both sides.
MARKS = _table(*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that ignores white space and case, asking it once for each distinct word.

    Such a tokenizer never joins characters across a space, so a text's ids are
    those of its words in a row. It parts a letter from the mark after it as
    well, so a word and its full stop are looked up apart.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether a token ends a word.
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Those of letters alone are told apart by the tokens that end them, others by offsets."""
        texts = [w.decode() for w in words]
        lettered = [t.lower().isalpha() for t in texts]
        others = [t for t, plain in zip(texts, lettered) if not plain]
        texts = [t for t, plain in zip(texts, lettered) if plain]
        for lo in range(0, len(texts), NEW_WORDS):
            part = texts[lo : lo + NEW_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(self.closes[ids]) + 1
            if len(cuts) == len(part):
                self._remember(part, ids, [0, *cuts.tolist()])
            else:
                others += part
        for lo in range(0, len(others), NEW_WORDS):
            part = others[lo : lo + NEW_WORDS]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.cumsum([0] + [len(t) + 1 for t in part])
            cuts = np.searchsorted(np.array([a for a, _ in found.offsets]), starts).tolist()
            self._remember(part, np.array(found.ids, "<u4"), cuts)

    def _remember(self, words: list[str], ids: np.ndarray, cuts: list[int]) -> None:
        data = ids.tobytes()
        self.known.update((w.encode(), data[4 * a : 4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given in UTF-8, in a row, and how many each text has."""
        text = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        inside = ~SPACES[text]
        letter = LETTERS[text]
        letter[1:] |= ACCENTED[text[1:]] & (text[:-1] == 0xC3)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | (letter[:-1] & MARKS[text[1:]])
        packed = text[inside]
        edges = np.append(np.flatnonzero(starts[inside]), len(packed)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(packed)]).dictionary_encode()
        word, (_, edges, packed) = words.indices.to_numpy(), words.dictionary.buffers()
        edges, packed = np.frombuffer(edges, np.int32)[: len(words.dictionary) + 1].tolist(), bytes(packed or b"")
        distinct = [packed[a:b] for a, b in zip(edges, edges[1:])]
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = distinct
        self._learn(new)
        ids = [self.known[w] for w in distinct]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        # Each word copies its ids from those of the distinct words.
        ends = np.cumsum(np.append(0, sizes[word]))
        source = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        until = ends[np.searchsorted(np.flatnonzero(starts), text_ends)]
        return np.frombuffer(b"".join(ids), "<u4")[source], np.diff(until, prepend=0)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, given in UTF-8, as little-endian unsigned 32-bit integers."""
        ids, sizes = self.encode_all(texts)
        return [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int, text_col: str = "text", id_col: str = "doc_id"
) -> None:
    """Write the token files of ``docs`` to the folder ``path``.

    ``definition`` is the tokenizer's JSON; ``end_id`` follows each document.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder = _encoder(sent.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for rows in small_batches(texts, BATCH_BYTES):
                ids, sizes = encoder.encode_all(texts[rows])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(rows.start, len(sizes)),
                        pa.array(np.full(len(sizes), part, np.int32)),
                        pa.array(before + ends - sizes),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.view(np.int32))),
                    ],
                    names=["id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(encode, schema)
        .write.options(**LAYOUT)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of the files in ``path``: id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens of all documents before. It comes from
    the counts alone, a sum for each file and then a running sum over the
    files; selecting no ``ids`` leaves those pages unread.
    """
    rows = spark.read.parquet(path)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("in_files_before"))
    # One row a file, sent to every task, so that the ids are not shuffled.
    return rows.join(F.broadcast(files), "part").select(
        F.col("id").alias(id_col), (F.col("in_files_before") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
