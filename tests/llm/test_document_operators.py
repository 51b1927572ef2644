"""The document operators on small invented tables, against brute force, exact round trips or known answers."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from cohortlens.llm import byte_bpe, exact_dedup, jaccard_join, language_id, licences, pitman_yor, repeats, source_mix, token_files, vector_dedup
from cohortlens.llm.licence_texts import IDENTIFIERS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, row int"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts: list[str | None]):
    """Documents with columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, None, 1, 2) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "One", "one", "ONE", "É", "é", "naïve œuvre – 漢字 🙂", prose(1, 300), prose(1, 300), prose(1, 299) + " other", "a" * 5000, prose(2, 30_000), "ab1-é漢" * 200 + " x" * 200 + "ab1-" * 200]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_duplicates(odd, empty):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(ODD):
        groups.setdefault(lowered(t), []).append(i)
    for r in exact_dedup.mark_duplicates(odd).collect():
        text = lowered(ODD[r["doc_id"]])
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(groups[text]), len(groups[text]), r["doc_id"] == max(groups[text]))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(odd.unionAll(odd))
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.mark_duplicates(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_words_and_their_marks_are_encoded_as_in_the_whole_text():
    encoder = token_files.WordEncoder(Path(token_files.default_tokenizer_path()).read_text())
    texts = ["It's. can't! O'ER,'s a.,b e.\u0301 ś.s a≠b a,\u0338 $$a$$ n't.", "a\x0bb a\x1cb a\x85b a\u2003b", "ΑΣ. ς İ. K,", "U.S.A. 3.14, x*2=y ##b !!", ""]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_only_distinct_words_reach_the_tokenizer():
    encoder, seen = token_files.WordEncoder(Path(token_files.default_tokenizer_path()).read_text()), []
    learn = encoder._learn
    encoder._learn = lambda words: (seen.extend(words), learn(words))
    texts = ["Été, été; été: (été) été&&& x% x@ x", "été- x/y ×, ÷. a×, b÷. 中文, İ, ǅ. ﬁ! x", "", " \n", "ab1c2, d'é's."]
    ids, sizes = encoder.encode_all([t.encode() for t in texts])
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
    assert len(seen) == len(set(seen)) and not {"été,".encode(), b"x%", b"x@"} & set(seen)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer, start = Tokenizer.from_file(path), 0
    token_files.write_tokens(odd, f"{scratch}/tokens", definition, end_id=1)
    for r in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        want = [*tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(want), want)
        start += len(want)
    token_files.write_tokens(empty, f"{scratch}/none", definition, end_id=1)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_chunks_of_text_without_spaces_grow_with_its_length():
    text = "ab1-" * 5_000 + "x y"
    chunks = list(byte_bpe.chunk_text(text, 100, 10))
    assert sum(len(part) for *_, part in chunks) < 1.2 * len(text)
    assert chunks[0][0] == 0 and chunks[-1][0] + len(chunks[-1][3]) == len(text)


def test_byte_bpe_in_overlapping_chunks_equals_the_whole(odd, empty):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    whole = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    tokens = byte_bpe.encode(odd, ranks, ["doc_id"], chunk=150, overlap=10)
    assert {r["doc_id"]: r["ids"] for r in tokens.collect()} == {i: whole.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    decoded = byte_bpe.decode(tokens, ranks, ["doc_id"]).collect()
    assert {r["doc_id"]: bytes(r["bytes"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(ODD)}
    assert byte_bpe.encode(empty, ranks, ["doc_id"]).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    # Invented words, each language with letters of its own and some shared ones.
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters[lang], k=5)) for i in range(40))
    rows = [(i, make(lang, i), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").withColumn("found", language_id.predict("text", model)).collect()
    assert sum(r["found"]["lang"] == r["lang"] for r in found) >= 0.95 * len(found)
    blank = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(language_id.predict("text", model)).collect()
    assert all(tuple(r[0]) == ("und", 0.0) for r in blank)
    assert language_id.learn(empty).languages == []


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(3)
    vectors = [c + draw.normal(scale=0.05, size=w) for w in (8, 20, 20, 3) for c in [draw.normal(size=w)] for _ in range(5)] + [np.ones(5)]
    rows = [(i, [float(x) for x in v], "w", 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, width string, first int")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.link_vectors(table).collect()}

    def alike(a, b):
        return len(a) == len(b) and bool(a @ b >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b))

    assert got == {i: sum(alike(a, b) for j, b in enumerate(vectors) if i != j) for i, a in enumerate(vectors)}
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 32))
    vectors = [c + draw.normal(scale=0.1, size=32) for c in centres for _ in range(6)] + [centres[0]] * 5
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    n = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (n <= linked.sum(1)).all() and n.sum() >= 0.9 * linked.sum()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(len(vectors), len(rows)))


def test_mix_meets_targets_and_repeats_itself(spark, odd, empty):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), f"s{i % 4}") for i in range(1200)], "doc_id long, text string, source string")
    report = source_mix.mix_report(docs, [5.0, 2.0, 1.0]).join(docs, "doc_id").collect()
    for source in {r["source"] for r in report}:
        rows = [r for r in report if r["source"] == source]
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 0.01 * rows[0]["target"]
    assert all(r["taken"] <= 3 * r["size"] for r in report)
    words = lambda rows: Counter(r["doc_id"] for r in rows)
    assert words(source_mix.mix(docs, [5.0, 2.0, 1.0]).collect()) == words(source_mix.mix(docs.repartition(7), [5.0, 2.0, 1.0]).collect())
    assert source_mix.mix_report(odd, [5.0, 2.0, 1.0]).count() == len(ODD)
    assert source_mix.mix(odd, [1.0]).columns == odd.columns
    assert source_mix.mix(empty, [1.0]).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(rows, [5.0, 2.0, 1.0], 3).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 970 * 2 / 3, "c": 970 / 3, None: 0.0})


def test_language_model_counts_and_held_out_scores(spark, odd, empty):
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in range(300)], "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    held = [i % 7 == 2 for i in range(300)]
    rows = pitman_yor.score_texts(docs.where("doc_id >= 20"), docs["doc_id"] % 7 != 2).collect()
    train = Counter(w for i in range(20, 300) if not held[i] for w in [*prose(i, 50).split(), None])
    for r in rows:
        words = [*prose(r["doc_id"], 50).split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (51, sum(train[w] > 0 for w in words), train.total())
        base = sum(np.log10((train[w] + 1) / (train.total() + len(train) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    assert sum(r["score"] for r in rows if not r["learn"]) > 1.02 * sum(r["base_score"] for r in rows if not r["learn"])
    assert pitman_yor.score_texts(odd, odd["doc_id"] > 99).count() == len(ODD)
    assert pitman_yor.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_word_pairs_that_occur_once_are_counted_without_being_seated(spark):
    rows = [(10 * before + word, before, word, 1 + (before * word) % 4 * (word % 3)) for before in range(8) for word in range(10)]
    shares, served, rest, discount = pitman_yor.seat_pairs(spark.createDataFrame(rows, "key long, before long, word long, n long"))
    shares = {r["key"]: r["share"] for r in shares.collect()}
    assert set(shares) == {key for key, *_, n in rows if n > 1}
    for r in rest.collect():
        own = {key: n for key, before, _, n in rows if before == r["before"]}
        single = (1 - discount) / (pitman_yor.STRENGTH + sum(own.values()))
        assert 0 < r["rest"] < 1 and r["rest"] + sum(shares.get(key, single) for key in own) == pytest.approx(1)
    tables = {r["word"]: r["served"] for r in served.collect()}
    assert all(8 <= tables[word] <= sum(n for *_, w, n in rows if w == word) for word in range(10))


@pytest.mark.parametrize("part", [20_000, 3])
def test_language_model_prefers_words_in_their_order(spark, monkeypatch, part):
    monkeypatch.setattr(pitman_yor, "PART_DISHES", part)
    # Invented texts, in which a word is followed by one of four.
    def walk(seed: int) -> list[str]:
        draw, at = random.Random(seed), seed % 40
        return [WORDS[at := (at * 3 + draw.randrange(4)) % 40] for _ in range(60)]

    texts = [" ".join(walk(i)) for i in range(100)] + [" ".join(sorted(walk(i), key=lambda w: zlib.crc32(w.encode()))) for i in range(90, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, docs["doc_id"] < 90).collect()}
    assert all(score[i] > score[i + 10] + 20 for i in range(90, 100))


def test_language_model_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(WORDS[(i + j) % 40] for j in range(30))) for i in range(60)], "doc_id long, text string")
    scores = lambda: {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, docs["doc_id"] < 40).collect()}
    whole = scores()
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 200)
    assert scores() == pytest.approx(whole)


def shingles(text: str | None) -> set:
    words = lowered(text).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_reachable(sets: list[set]) -> list[int]:
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 2])
def test_jaccard_join_equals_brute_force(spark, odd, empty, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = [*ODD[:12]]
    for family in range(6):
        words = prose(family + 50, 120).split()
        for copy in range(5):
            words = words[:]
            words[random.Random(copy).randrange(120)] = f"new{copy}"
            texts.append(" ".join(words) if family % 2 else " ".join([*words, *prose(999, 60).split()]))
    sets = [shingles(t) for t in texts]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, smallest_reachable(sets)))}
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_common_shingles_come_last():
    found = np.arange(100, dtype=np.uint64)
    common = np.zeros(jaccard_join.COMMON_BITS // 8, np.uint8)
    common[1] = 0b101  # hashes 8 and 10
    shared = jaccard_join.is_common(found, common)
    first = jaccard_join.first_shingles(found, shared, percent=80)
    assert first.tolist() == [n for n in range(23) if n not in (8, 10)]


def test_the_set_with_most_common_shingles_is_the_pivot():
    edited, original = np.array([True] * 8 + [False] * 2), np.ones(10, bool)
    assert jaccard_join.pivot_rank(9, original) < jaccard_join.pivot_rank(1, edited)
    assert jaccard_join.pivot_rank(1, original) < jaccard_join.pivot_rank(9, original)


@pytest.mark.parametrize("part, shard_bytes", [(1_000, 600_000), (2, 600_000), (2, 500)])
def test_repeated_strings_equal_brute_force(spark, empty, monkeypatch, part, shard_bytes):
    monkeypatch.setattr(repeats, "PART", part)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    shared = prose(7, 60)
    texts = [*ODD[:13], *(f"{prose(i, 40)} {shared} {prose(i + 50, 30)}" for i in range(100, 106)), "ab" * 150, prose(8, 50) + " " + prose(8, 50)]
    texts += ["-" * 120, "=" * 9_000 + prose(9, 60), f"{prose(10, 30)} " * 40]
    length, data = 100, [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for r in repeats.remove_repeats(table(spark, texts), length).collect():
        d = data[r["doc_id"]]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(r["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert sum(s["end"] - s["start"] for s in r["spans"]) == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_rows_of_one_character_are_cut_into_few_pieces():
    texts = [b"=" * 500_000, b"-=" * 100_000, b"." * 450]
    owner, first, last, places, _ = repeats.anchor_runs(texts, 400)
    assert (last - first + 400).sum() < 1.2 * sum(map(len, texts))
    assert places[owner == 2].tolist() == [51]


def test_near_copies_part_by_longer_anchors():
    # Invented near copies: a number in the middle lies in nearly every string, and tells them apart.
    begin, end = prose(3, 80)[:230].encode(), prose(4, 80)[:230].encode()
    texts = [begin + b" %06d " % i + end for i in range(200)]
    texts += texts[:5]
    anchors = lambda longer: Counter(repeats.anchor_runs(texts, 400, longer)[4].tolist())
    assert max(anchors(False).values()) > 100
    assert max(anchors(True).values()) == 2


def test_licence_notices(spark, odd, empty):
    texts = ["Some text.\nReleased under the MIT license", "licensed under CC BY-NC 3.0.", "Permission is hereby granted to enter.", None, ""]
    got = {(r["doc_id"], r["licence"], r["notices"]) for r in licences.find_notices(table(spark, texts)).collect()}
    assert got == {(0, "MIT", 1), (1, "CC-BY-NC", 1)}
    assert licences.find_notices(odd).count() == licences.find_notices(empty).count() == 0


def test_licence_notices_inside_longer_passages(spark):
    # Invented documents around the known wordings.
    wording = {name: text for name, text in licences.TEMPLATES if len(text) > 150}
    comment = lambda text: "\n".join(["/*", " * Copyright 2024 Jane Doe", " *", *(f" * {line}" for line in textwrap.wrap(text, 60)), " *", " * More words follow here.", " */"])
    texts = [
        comment(wording["MIT"]),
        "Copyright 2024 Jane Doe. Released under the MIT License.",
        f"We wrote it in spring. {wording['GPL']} It was used by many people after that.",
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.",
    ]
    got = {(r["doc_id"], r["licence"], r["notices"]) for r in licences.find_notices(table(spark, texts)).collect()}
    assert got == {(0, "MIT", 1), (1, "MIT", 1), (2, "GPL", 1), (3, "MIT", 1), (3, "Apache-2.0", 1)}


def test_licence_identifiers_and_versions(spark):
    # Invented documents around the known wordings.
    texts = [f"# SPDX-License-Identifier: {identifier}\nimport os" for _, identifier in IDENTIFIERS]
    texts += [
        "// SPDX-License-Identifier: Unheard-Of",
        "This work is licensed under the GNU General Public License, version 2. SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the Boost Software License, Version 1.0.",
    ]
    got = {(r["doc_id"], r["licence"], r["version"]) for r in licences.find_notices(table(spark, texts)).collect()}
    n = len(IDENTIFIERS)
    assert {(i, licence) for i, licence, _ in got if i < n} == {(i, licence) for i, (licence, _) in enumerate(IDENTIFIERS)}
    assert {(i, version) for i, _, version in got if i in (0, 1, 5)} == {(0, None), (1, "2"), (5, "3")}
    assert {x for x in got if x[0] >= n} == {(n + 1, "GPL", "2"), (n + 1, "GPL", "3"), (n + 2, "LGPL", "2.1"), (n + 3, "BSL-1.0", "1")}


def test_checksum_of_ids(spark):
    from cohortlens.llm.checksums import ids_crc32

    got = spark.createDataFrame([([1, 258],)], "ids array<int>").select(ids_crc32("ids")).first()[0]
    assert got == zlib.crc32(b"\x01\0\0\0\x02\x01\0\0")
