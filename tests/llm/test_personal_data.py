"""Personal data: patterns against plain regular expressions, and what the field adds. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from cohortlens.llm import personal_data, queries, skip_chain
from small_tables import written


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = {
        "email": re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        "ip": (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))),
        "card": (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, matches in found.items() for m in matches]


CALL = "Call +1 (499) 555-6503 now. "
TEXTS = [
    None,
    "",
    CALL + "Later it was 555-6503, as before.",
    "Write to jane.doe77@mail.example.com soon, or to Jane.Doe77@mail again",
    "a@b@c.d a@b.c%d@e.f 1.2.3.4.5.6.7.8 1.2.3.256 0001.2.3.4 +1234567 +12345678",
    "4432-5073-7903-5540 and 4432507379035541",
    "no numbers here",
    "chapter 12 of 34",
    "a" * 20_000 + "@x.y " + "1" * 20_000 + " " + "1." * 9_000,
]


def test_spans_of_whole_documents(spark, scratch):
    texts = TEXTS + [f"{CALL} {i}. and {i} more" for i in range(60)]
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, written(spark, scratch, texts)).collect()}
    assert len(rows) == len(texts)
    added = {}
    for i, text in enumerate(texts):
        base = by_patterns(text or "")
        row, listed = rows[i], [":".join(map(str, span)) for span in base]
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s[0] == kind for s in base) for kind in personal_data.KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        spans = row["spans"].split(",") if row["spans"] else []
        assert set(listed) <= set(spans)
        assert spans == sorted(spans, key=lambda s: (personal_data.KINDS.index(s.split(":")[0]), int(s.split(":")[1])))
        added[i] = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in spans if s not in listed)]
    # A number without its country code is the same phone number as before.
    assert added[2] == [("phone", "555-6503")]
    assert not any(added[i] for i in (0, 1, 6, 7)) and not any(added[i] for i in range(len(TEXTS), len(texts)))


def test_patterns_on_random_text():
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@-+ 2(9%é", k=draw.randint(0, 25)))
        found = [(kind, *span) for kind, spans in zip(personal_data.KINDS, personal_data.written_in_full(text)) for span in spans]
        assert found == by_patterns(text), text


def test_messages_give_exact_marginals_without_loops():
    draw = np.random.default_rng(1)
    potentials = skip_chain.Potentials(draw.normal(size=(4, 3)), draw.normal(size=(3, 3)), draw.normal(size=(3, 3)))
    # Words 0 and 1 follow one another, words 1 and 3 are alike, word 2 is known.
    words = skip_chain.Words(np.array([[0], [1], [2], [3]]), np.array([-1, -1, 1, -1]), np.array([False, True, True, False]), np.array([-1, 0, -1, 0]))
    want = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3, 3):
        *y, shared = labels
        if y[2] != 1:
            continue
        score = sum(potentials.own[i, y[i]] for i in (0, 1, 3)) + potentials.chain[y[0], y[1]] + potentials.chain[y[1], y[2]]
        score += potentials.skip[shared, y[1]] + potentials.skip[shared, y[3]]
        for i in range(4):
            want[i, y[i]] += np.exp(score)
    assert np.allclose(skip_chain.marginals(words, potentials), want / want.sum(axis=1, keepdims=True))


def test_empty_table(spark, scratch):
    assert queries.personal_data_spans(spark, written(spark, scratch, [])).count() == 0
