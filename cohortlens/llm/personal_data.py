"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in full. The same address or number often comes
again in a form that no pattern takes, such as a phone number without its country
code. A skip-chain conditional random field judges those words: words that are
alike anywhere in a document pull each other towards one label, and so do words
that follow one another. What the patterns find is kept as it is and the field
adds to it.

Only words with a digit or an ``@`` can be part of such data, so only they are
judged. The field learns from all documents: each task counts what marked words
look like, and the counts, of which there is a fixed largest number, are fitted.

Places are in characters, ends exclusive. A null text counts as empty and has no
spans; rows that repeat get the same spans each; an empty table teaches nothing and
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.skip_chain import Potentials, Words, fit, marginals

KINDS = ("email", "ip", "card", "phone")
#: How sure the field must be of a word.
LEAST_PROBABILITY = 0.9
#: Letters and digits that alike words have in common at least; shorter numbers mean many things.
LEAST_ALIKE = 5
#: Characters of texts that are judged together.
JUDGED_CHARS = 4_000_000

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive quantifiers keep these linear on very long runs.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[ \t-\r]")
_NOT_ALIKE = re.compile(r"[\W_]+")
#: Marks that are not part of the data when they stand around a word.
_AROUND = "\"'[]<>{},;:.!?*#$%&|"
#: Twice a digit, its own digits added up, as card numbers count every other one.
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_byte(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(map(_is_byte, four)):
                yield start, end
            start = end + 1


def _passes_check(digits: str) -> bool:
    """Whether the last digit of a card number agrees with the others."""
    backwards = [int(d) for d in reversed(digits)]
    return (sum(backwards[::2]) + sum(_DOUBLED[d] for d in backwards[1::2])) % 10 == 0


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and _passes_check(digits)


def _cards(text: str) -> Iterator[Span]:
    for run in _DIGITS.finditer(text):
        if run.end() - run.start() >= 16 and _is_card(_NOT_DIGIT.sub("", run[0])):
            yield run.span()


def _phones(text: str) -> Iterator[Span]:
    for run in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", run[0])) <= 15:
            yield run.span()


def written_in_full(text: str) -> list[list[Span]]:
    """What the patterns find, a list of spans for each of ``KINDS``."""
    return [list(found(text)) for found in (_emails, _ips, _cards, _phones)]


# --- Marked words as the field sees them --------------------------------------------------------


def _marked_words(text: str) -> Iterator[Span]:
    """Words between white space that hold a digit or an ``@``."""
    end = 0
    while mark := _MARK.search(text, end):
        start = max(text.rfind(space, end, mark.start()) for space in " \t\n\v\f\r") + 1
        start = max(start, end)
        space = _SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        yield start, end


#: Largest value of each feature of a word, and the number its values start from.
_FEATURES = {"at": 1, "digits": 5, "letters": 1, "dots": 3, "head": 2, "hyphen": 1, "valid": 1}
_FIRST = np.cumsum([0] + [most + 1 for most in _FEATURES.values()])
WIDTH = int(_FIRST[-1])


def _features(word: str) -> tuple[int, ...]:
    digits = _NOT_DIGIT.sub("", word)
    core = word.strip(_AROUND + "()")
    size = int(np.searchsorted((0, 3, 7, 15, 19), len(digits)))
    parts = core.split(".")
    valid = _is_card(digits) or len(parts) == 4 and all(p.isdecimal() and p.isascii() and _is_byte(p) for p in parts)
    dots = min(len(parts) - 1, 4)
    return (
        int("@" in word),
        size,
        int(any(map(str.isalpha, word))),
        (dots + 1) // 2 if dots < 3 else dots - 1,
        "+(".find(word[0]) + 1,
        int("-" in core),
        int(valid),
    )


def _alike(word: str) -> str:
    """What alike words have in common: letters and digits in lower case, of an address those before the ``@``."""
    return _NOT_ALIKE.sub("", word.partition("@")[0]).lower()


def _as_words(texts: Sequence[str]) -> tuple[Words, list[tuple[int, int, int]], list[list[list[Span]]]]:
    """The marked words of ``texts``, where each one lies (text, start, end), and what the patterns find."""
    features, label, follows, group, places, full = [], [], [], [], [], []
    numbers: dict[tuple[int, str], int] = {}
    for number, text in enumerate(texts):
        found = written_in_full(text)
        full.append(found)
        at = [0] * len(KINDS)
        last = None
        for start, end in _marked_words(text):
            word = text[start:end]
            kind = -1
            for k in reversed(range(len(KINDS))):
                while at[k] < len(found[k]) and found[k][at[k]][1] <= start:
                    at[k] += 1
                if at[k] < len(found[k]) and found[k][at[k]][0] < end:
                    kind = k + 1
            key = _alike(word)
            features.append(_features(word))
            label.append(kind)
            follows.append(last is not None and start - last == 1)
            group.append(numbers.setdefault((number, key), len(numbers)) if len(key) >= LEAST_ALIKE else -1)
            places.append((number, start, end))
            last = end
    shape = (len(label), len(_FEATURES))
    return (
        Words(
            np.array(features, np.int64).reshape(shape) + _FIRST[:-1],
            np.array(label, np.int64),
            np.array(follows, bool),
            np.array(group, np.int64),
        ),
        places,
        full,
    )


def _in_parts(texts: pa.Array) -> Iterator[list[str]]:
    """``texts`` in lists of limited size."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > JUDGED_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


# --- Learning -------------------------------------------------------------------------------------


def _observed(words: Words) -> Counter:
    """How often words with given features, labels around them and label come.

    Words that no pattern takes are of no kind, unless a word like them is of one:
    what those are is the question, so they teach nothing.
    """
    label = np.maximum(words.label, 0)
    before = np.where(words.follows, np.roll(label, 1), -1)
    behind = np.where(np.roll(words.follows, -1), np.roll(label, -1), -1)
    grouped = words.group >= 0
    kinds = len(KINDS) + 1
    votes = np.zeros((words.group.max(initial=-1) + 1, kinds), np.int64)
    np.add.at(votes, (words.group[grouped], label[grouped]), 1)
    others = votes[words.group[grouped]]
    others[np.arange(len(others)), label[grouped]] -= 1
    around = np.full(len(label), -1)
    around[grouped] = np.where(others.sum(axis=1) > 0, others.argmax(axis=1), -1)
    open_question = np.zeros(len(label), bool)
    open_question[grouped] = (label[grouped] == 0) & (others[:, 1:].sum(axis=1) > 0)
    rows = np.column_stack([words.features, before, behind, around, label])[~open_question]
    return Counter(map(tuple, rows.tolist()))


def learn(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Fit the field to all of ``docs``, taking what the patterns find as the truth."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for texts in _in_parts(batch.column(0)):
                seen += _observed(_as_words(texts)[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(k) for k in seen], pa.list_(pa.int64())), pa.array(list(seen.values()), pa.int64())], names=["word", "n"]
        )

    counts = docs.select(text_col).mapInArrow(observe, "word array<long>, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy("word").collect()
    table = np.array([r["word"] for r in rows], np.int64).reshape(len(rows), len(_FEATURES) + 4)
    return fit(table[:, :-4], table[:, -4:-1], table[:, -1], np.array([r["n"] for r in rows], float), WIDTH, len(KINDS) + 1)


# --- Finding --------------------------------------------------------------------------------------

_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
FOUND = T.StructType([T.StructField("base", _SPANS), T.StructField("spans", _SPANS)])
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _added(texts: Sequence[str], words: Words, places: list[tuple[int, int, int]], potentials: Potentials) -> dict[int, list[tuple[int, int, int]]]:
    """For each text the spans (kind, start, end) of words that no pattern takes and the field is sure of."""
    added: dict[int, list[tuple[int, int, int]]] = {}
    if not len(places):
        return added
    likely = marginals(words, potentials)
    kind = np.where(likely.max(axis=1) >= LEAST_PROBABILITY, likely.argmax(axis=1), 0)
    kind[words.label >= 0] = 0
    last = -2
    for i in np.flatnonzero(kind):
        number, start, end = places[i]
        word = texts[number][start:end]
        start += len(word) - len(word.lstrip(_AROUND))
        end -= len(word) - len(word.rstrip(_AROUND))
        spans = added.setdefault(number, [])
        if last == i - 1 and words.follows[i] and spans and spans[-1][0] == kind[i] - 1:
            spans[-1] = (spans[-1][0], spans[-1][1], max(end, spans[-1][2]))
        elif start < end:
            spans.append((int(kind[i]) - 1, start, end))
        last = i
    return added


def _find(texts: Sequence[str], potentials: Potentials) -> Iterator[tuple[list[dict], list[dict]]]:
    words, places, full = _as_words([*texts])
    words.label = np.where(words.label > 0, words.label, -1)
    added = _added(texts, words, places, potentials)

    def listed(spans) -> list[dict]:
        return [{"kind": KINDS[k], "start": start, "end": end} for k, start, end in sorted(spans)]

    for number, found in enumerate(full):
        base = [(k, *span) for k, spans in enumerate(found) for span in spans]
        yield listed(base), listed(chain(base, added.get(number, [])))


def find_personal_data(
    docs: DataFrame, potentials: Potentials, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row, with ``base``, the spans that patterns find, and ``spans``, all of them.

    Both are lists of kind, start and end, by kind in the order of ``KINDS`` and then by start.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        pairs = [pair for part in _in_parts(texts) for pair in _find(part, potentials)]
        base, spans = zip(*pairs) if pairs else ([], [])
        return pa.StructArray.from_arrays([pa.array(base, _ARROW_SPANS), pa.array(spans, _ARROW_SPANS)], names=FOUND.names)

    rows = docs.select(*[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)], found(F.col(text_col)).alias("found"))
    return rows.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)], "found.*")
