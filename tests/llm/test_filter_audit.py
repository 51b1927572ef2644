"""The filter audit against a version that applies the filters to one document after another."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cohortlens.llm import filter_audit, queries, text_trie
from small_tables import written


def failing(text: str, first: dict[str, int], number: int) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": first[text] < number,
    }
    return "".join(letter for letter, fails in tests.items() if fails)


def audited(texts: list[str | None], labels: list[tuple]) -> dict[tuple, tuple]:
    texts = [t or "" for t in texts]
    first = {t: i for i, t in reversed(list(enumerate(texts)))}
    marks = {i: (q == 1, x == 1) for i, q, x in labels}
    documents = [(("en", "de", "")[i % 3], failing(t, first, i), marks.get(i, (False, False))) for i, t in enumerate(texts)]
    rows, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (good, toxic) in documents:
            gone = False
            for step, letter in enumerate(order, 1):
                row, hit = rows[part, order, step], letter in fails
                row["unique"] += fails == letter
                row["redundant"] += hit and gone
                if hit and not gone:
                    gone = True
                    row.update(removed=1, good=int(good), toxic=int(toxic))
                    shapley[part, letter] += 1
                row["kept"] += not gone
    names = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {key: (*(row[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def some_texts() -> list[str | None]:
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["NEWS", "50%", "naïve", "漢字"]
    head = " ".join(draw.choices(words, k=250))
    texts = [None, "", " \n", "A", "a", head, head + " end", head, "\x1cx", "é" * 50 + "AB"]
    for _ in range(60):
        texts.append(" ".join(draw.choices(words[: draw.choice((5, 300, 304))], k=draw.choice((3, 199, 200, 400)))))
        texts.append(head[: draw.randint(1, len(head))])
    return texts + texts[::-1] + [head] * 80


@pytest.mark.parametrize("held, dealt", [(filter_audit.HELD_BYTES, filter_audit.RANGE_BYTES), (4_000, 6_000)])
def test_every_order_matches_filters_applied_one_by_one(spark, scratch, monkeypatch, held, dealt):
    monkeypatch.setattr(filter_audit, "HELD_BYTES", held)
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", dealt)
    texts = some_texts()
    labels = [(i, (1, 0, None)[i % 3], (0, 1)[i % 2]) for i in range(0, len(texts), 2)] + [(10**6, 1, 1)]
    got = queries.filter_overlap(spark, written(spark, scratch, texts, labels)).collect()
    want = audited(texts, labels)
    assert len(got) == len(want) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_empty_table(spark, scratch):
    assert queries.filter_overlap(spark, written(spark, scratch, [])).count() == 0


def test_rows_of_one_id_do_not_repeat_each_other(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (2, "same", "en"), (None, "same", "en")], "doc_id long, text string, lang string")
    fails = sorted(r["fails"] for r in filter_audit.failed_filters(docs).collect())
    assert fails == ["A", "A", "AE", "AE"]


def test_trie_keeps_the_smallest_id_of_each_text():
    draw = random.Random(2)
    rows = [("".join(draw.choices("ab", k=draw.randint(0, 7))).encode(), draw.randint(0, 50)) for _ in range(2_000)]
    trie, repeats = text_trie.TextTrie(), []
    for text, number in rows:
        repeats += trie.add(text, number, (text, number))
    least = {t: min(n for s, n in rows if s == t) for t, _ in rows}
    kept = [row for _, row in trie.firsts()]
    assert Counter(kept) == Counter(r for r in rows if r[1] == least[r[0]])
    assert Counter(repeats) == Counter(r for r in rows if r[1] > least[r[0]])
    assert [t for t, _ in trie.firsts()] == sorted(t for t, _ in kept)


def test_ranges_follow_long_shared_beginnings(spark):
    texts = ["x" * 700 + f"{i:03}" * 20 for i in range(200)] + ["y" * 1_000] * 500 + [None, ""]
    starts = text_trie.range_starts(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 20_000)
    sizes = Counter(text_trie.range_of(t.encode(), starts) for t in set(texts) if t)
    assert max(sizes.values()) < 80
