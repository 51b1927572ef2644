"""Documents rearranged for fill-in-the-middle training, and put back together.

A text is cut at two of its line ends into prefix, middle and suffix. Either
order ends with the middle, which the model learns to fill in:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

All texts of a batch are moved at once. A difference array holds, at each cut,
by how much the shift of the bytes changes; its running sum gives every byte its
place in the output, and one scatter writes them. Putting texts back finds the
marks, builds the same shifts and gathers the bytes from where they went.

Cuts and order follow from the document's id alone, so reruns agree. A text that
is empty, null or holds one of the marks itself stays as it is (``plain``). Rows
that repeat are treated alike and an empty table gives an empty result; a null id
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.arrow_text import joined_bytes, split_texts

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Bytes that are given their places at a time.
BLOCK = 1 << 20

ARRANGED = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


def _moves(pieces: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of the bytes 0 to ``size`` and the place each byte moves to.

    ``pieces`` are the first bytes of the pieces, ascending; empty ones share theirs with the next.
    """
    changes = np.diff(shifts, prepend=0)
    shift = 0
    for start in range(0, size, BLOCK):
        end = min(start + BLOCK, size)
        steps = np.zeros(end - start, np.int64)
        first, last = np.searchsorted(pieces, [start, end])
        np.add.at(steps, pieces[first:last] - start, changes[first:last])
        steps[0] += shift
        moved = np.cumsum(steps)
        shift = moved[-1]
        yield slice(start, end), np.arange(start, end) + moved


def _found(held: np.ndarray, mark: bytes) -> np.ndarray:
    """Where ``mark`` starts in ``held``."""
    starts = len(held) - len(mark) + 1
    if starts <= 0:
        return np.zeros(0, np.int64)
    hit = held[:starts] == mark[0]
    for i in range(1, len(mark)):
        hit &= held[i : starts + i] == mark[i]
    return np.flatnonzero(hit)


def _shifts(start, cut, end, out, suffix_first, plain, marks) -> np.ndarray:
    """By how much the bytes of each text's prefix, middle and suffix move, a row for each text.

    ``cut`` holds the two cuts of each text; ``out`` is where its output starts.
    """
    p, s, m = (len(mark) for mark in marks)
    before, behind = cut[0] - start, end - cut[1]
    prefix = np.where(suffix_first, out + s + behind + p, out + p) - start
    suffix = np.where(suffix_first, out + s, out + p + before + s) - cut[1]
    middle = out + p + s + m + before + behind - cut[0]
    return np.where(plain, out - start, np.stack([prefix, middle, suffix])).T


def _arrange(texts: pa.Array, draws: Sequence[np.ndarray], plain_from: int, spm_below: int, marks: Sequence[bytes]) -> pa.Array:
    held, places = joined_bytes(texts)
    start, end = places[:-1], places[1:]
    breaks = np.flatnonzero(held == ord("\n"))
    first = np.searchsorted(breaks, start)
    whole = np.searchsorted(breaks, end) - first
    lines = whole + ((end > start) & (np.append(held, 0)[end - 1] != ord("\n")))
    ends = np.append(breaks + 1, 0)

    def line_end(k: np.ndarray) -> np.ndarray:
        return np.where(k == 0, start, np.where(k <= whole, ends[np.minimum(first + k - 1, len(breaks))], end))

    one, two = draws[0] % (lines + 1), draws[1] % (lines + 1)
    cut = np.stack([line_end(np.minimum(one, two)), line_end(np.maximum(one, two))])
    plain = (end == start) | (draws[2] % 100 >= plain_from)
    for mark in marks:
        hits = _found(held, mark)
        plain |= np.searchsorted(hits, start) < np.searchsorted(hits, end - len(mark), side="right")
    suffix_first = draws[3] % 100 < spm_below

    out = np.append(0, np.cumsum(end - start + np.where(plain, 0, sum(map(len, marks)))))
    pieces = np.stack([start, cut[0], cut[1]]).T
    made = np.empty(out[-1], np.uint8)
    for block, to in _moves(pieces.ravel(), _shifts(start, cut, end, out[:-1], suffix_first, plain, marks).ravel(), len(held)):
        made[to] = held[block]
    at = out[:-1], cut[0] - start, end - cut[1]
    p, s, m = (len(mark) for mark in marks)
    heads = (
        np.where(suffix_first, at[0] + s + at[2], at[0]),
        np.where(suffix_first, at[0], at[0] + p + at[1]),
        at[0] + p + s + at[1] + at[2],
    )
    for mark, head in zip(marks, heads):
        for i, byte in enumerate(mark):
            made[head[~plain] + i] = byte

    # Characters are counted by the bytes that start one; an empty piece has none.
    begins = np.append((held & 0xC0) != 0x80, False).astype(np.uint8)
    sizes = np.diff(np.append(pieces.ravel(), len(held)))
    chars = np.where(sizes > 0, np.add.reduceat(begins, pieces.ravel(), dtype=np.int64), 0).reshape(-1, 3)
    form = np.where(plain, PLAIN, np.where(suffix_first, SPM, PSM))
    return pa.StructArray.from_arrays(
        [
            pa.array(lines, pa.int64()),
            pa.array(form.tolist(), pa.string()),
            pa.array(chars[:, 0], pa.int64(), mask=plain),
            pa.array(chars[:, 1], pa.int64(), mask=plain),
            split_texts(made, out),
        ],
        names=ARRANGED.names,
    )


def _put_back(outputs: pa.Array, forms: pa.Array, marks: Sequence[bytes]) -> pa.Array:
    held, places = joined_bytes(outputs)
    out, stop = places[:-1], places[1:]
    form = np.array(forms.fill_null(PLAIN).to_pylist(), object)
    plain, suffix_first = form == PLAIN, form == SPM
    p, s, m = (len(mark) for mark in marks)
    # Each arranged text holds every mark once.
    at = []
    for mark in marks:
        hits = np.append(_found(held, mark), len(held))
        at.append(np.where(plain, out, hits[np.searchsorted(hits, out)]))
    before = np.where(suffix_first, at[2], at[1]) - at[0] - p
    behind = np.where(suffix_first, at[0], at[2]) - at[1] - s
    middle = stop - at[2] - m
    size = np.where(plain, stop - out, before + middle + behind)
    start = np.append(0, np.cumsum(size))
    begin, end = start[:-1], start[1:]
    cut = np.where(plain, begin, np.stack([begin + before, begin + before + middle]))
    text = np.empty(start[-1], np.uint8)
    shifts = _shifts(begin, cut, end, out, suffix_first, plain, marks)
    for block, source in _moves(np.stack([begin, cut[0], cut[1]]).T.ravel(), shifts.ravel(), len(text)):
        text[block] = held[source]
    return split_texts(text, start)


def arrange(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    id_col: str = "doc_id",
    seed: int = 7,
    fim_percent: int = 100,
    spm_percent: int = 50,
    marks: Sequence[str] = MARKS,
) -> DataFrame:
    """The columns ``keep`` of every row, and its text rearranged.

    Adds ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``. ``fim_percent`` of the texts are rearranged, and of those
    ``spm_percent`` with the suffix first.
    """
    encoded = [mark.encode() for mark in marks]
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        numbers = [a.to_numpy(zero_copy_only=False) for a in (one, two, three, four)]
        return _arrange(texts, numbers, fim_percent, spm_percent, encoded)

    made = docs.select(*[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)], arranged(F.col(text_col), *draws).alias("made"))
    return made.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)], "made.*")


def put_back(output: str | Column, form: str | Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``arrange`` made ``output`` from."""
    encoded = [mark.encode() for mark in marks]

    @F.arrow_udf(T.StringType())
    def text(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _put_back(outputs, forms, encoded)

    return text(output, form)
