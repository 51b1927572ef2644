"""Rearranged documents against a version that cuts one text at a time."""

from __future__ import annotations

import hashlib
import random
import re

from cohortlens.llm import fill_in_middle, queries
from small_tables import written


def rearranged(number: int, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    code = hashlib.sha256(f"7:{number}".encode()).hexdigest()
    one, two, _, four = (int(code[8 * i : 8 * i + 8], 16) for i in range(4))
    first, second = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or any(mark in text for mark in fill_in_middle.MARKS):
        return len(lines), "plain", None, None, text
    if four % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_text_is_cut_and_put_back(spark, scratch):
    draw = random.Random(5)
    texts = [None, "", "\n", "a", "a\n", "\n\n", "<P>", "<P", "x<M>y\n", "é\n漢🙂", "line\n" * 30_000]
    texts += ["".join(draw.choices("ab\n\n é🙂<PSM>", k=draw.randint(0, 60))) for _ in range(1_000)]
    texts += [texts[-1]] * 3
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.fill_in_middle_round_trip(spark, written(spark, scratch, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        *told, output = rearranged(i, text)
        assert got[i] == (*told, digest(output), digest(text or "")), (i, text)


def test_bytes_moved_in_many_blocks(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fill_in_middle, "BLOCK", 3)
    texts, marks = ["one\ntwo\nthree\n", "é\nè", "", "x\ny\nz"], [m.encode() for m in fill_in_middle.MARKS]
    draws = [np.array(d) for d in ([1, 2, 0, 3], [2, 1, 0, 1], [0] * 4, [99, 1, 1, 99])]
    made = fill_in_middle._arrange(pa.array(texts), draws, 100, 50, marks)
    assert made.field("output").to_pylist() == ["<P>one\n<S>three\n<M>two\n", "<S><P>é\n<M>è", "", "<P>x\n<S><M>y\nz"]
    assert fill_in_middle._put_back(made.field("output"), made.field("form"), marks).to_pylist() == texts


def test_empty_table_and_kept_columns(spark, scratch):
    docs = spark.read.parquet(f"{written(spark, scratch, [])}/documents.parquet")
    made = fill_in_middle.arrange(docs, ["doc_id", "lang", "source"], fim_percent=50)
    assert made.columns == ["doc_id", "lang", "source", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert made.count() == 0
