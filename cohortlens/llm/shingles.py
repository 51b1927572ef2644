"""Word shingles of whole texts as 64-bit hashes, worked out for many texts at once.

A text is lower-cased from A to Z and cut into words at spaces and the control
characters 9 to 13. A word is hashed as a polynomial in its bytes, of which all
words of a batch take their values from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
_ODD = 6364136223846793005
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)


def _power(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of an odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 1 << 20)
        _powers = np.empty((2, size), np.uint64)
        _powers[:, 0] = 1
        _powers[0, 1:], _powers[1, 1:] = _ODD, pow(_ODD, -1, 1 << 64)
        np.multiply.accumulate(_powers, axis=1, out=_powers)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def polynomial_sums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which any stretch of ``text`` gets its hash: the difference of two, times the inverse at its start."""
    power = _power(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[text] * power[0, : len(text)], out=sums[1:])
    return sums, power[1]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and where the words of each text begin and end in it."""
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    text = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    space = np.concatenate([[True], _SPACE[text]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums, inverse = polynomial_sums(text)
    words = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return words, np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in data]))


def shingle_sets(texts: list[str], size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    A text with fewer words than a shingle has one made of all of them; one
    without words has none.
    """
    words, at = word_hashes(texts)
    whole = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        whole = mixed(whole + np.uint64(i + 1) + words[i : i + len(whole)])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            found = np.sort(whole[a : b - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            short = np.uint64(b - a)
            for i in range(a, b):
                short = mixed(words[i : i + 1] + short)[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def small_batches(texts: list[str | bytes | None], most: int = 2_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of up to ``most`` characters or bytes, or of one text."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(t or "")
    if len(texts) > start:
        yield slice(start, len(texts))
