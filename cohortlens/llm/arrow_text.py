"""Texts of an Arrow batch as one run of bytes, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and where each starts, the total last. A null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[places[0] : places[-1]], places - places[0]


def split_texts(held: np.ndarray, places: np.ndarray) -> pa.Array:
    """The texts whose bytes lie behind one another in ``held``, each starting at its place."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(places, np.int64)), pa.py_buffer(np.ascontiguousarray(held))]
    return pa.Array.from_buffers(pa.large_string(), len(places) - 1, buffers).cast(pa.string())
