"""Line removal against the edit distance of all pairs of lines."""

from __future__ import annotations

import random

import pytest

from shoplake.llm import lines


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near(a: list[bytes], b: list[bytes], edits: int) -> bool:
    if max(len(a), len(b)) < lines.LEAST_WORDS:
        a, b = b" ".join(a).decode(), b" ".join(b).decode()
    return min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits


def expected(texts: dict[int, str | None], edits: int) -> dict[int, str | None]:
    seen, out = [], {}
    for d in sorted(texts):
        kept = []
        for line in (texts[d] or "").split("\n"):
            w = line.encode().split()
            gone = w and any(w == s or near(w, s, edits) for s in seen)
            if w:
                seen.append(w)
            if not gone:
                kept.append(line)
        out[d] = None if texts[d] is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_against_all_pairs(spark, odd_texts, edits):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randrange(5, 20))] for _ in range(12)]
    texts = list(odd_texts)
    for _ in range(60):
        chosen = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(words))
                words[i : i + rng.randrange(2)] = rng.choice([[], ["new"], [rng.choice("abcdefgh")]])
            chosen.append(rng.choice([" ", "  "]).join(words))
        texts.append("\n".join(chosen))
    rng.shuffle(texts)
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([*rows.items(), (None, texts[0])], "doc_id long, text string").repartition(3)
    got = lines.remove(docs, edits=edits).collect()
    want = expected(rows, edits)
    assert len(got) == len(rows) + 1
    for g in got:
        assert g.text == (texts[0] if g.doc_id is None else want[g.doc_id]), g.doc_id


def test_two_words_one_typo_and_no_spaces(spark):
    pairs = [
        ("one two three four five six seven eight nine ten", "one TWO three four five six seven eight NINE ten"),
        ("Read more here", "Read mroe here"),
        ("今天天气很好我们去公园", "今天天气不好我们去公园"),
    ]
    docs = spark.createDataFrame([(i, "\n".join(p[i] for p in pairs)) for i in (0, 1)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in lines.remove(docs).collect()} == {0: 0, 1: 3}


@pytest.mark.parametrize("a, b, close", [("a b c", "a b c", True), ("a b c", "a x c", True), ("a a", "a a a", True), ("a b", "b a", False), ("", "a", True), ("a b c d", "b c d e", False)])
def test_within_one_word(a, b, close):
    assert lines.within(a.split(), b.split(), 1) == close


def test_odd_columns_and_empty_table(odd_docs):
    got = lines.remove(odd_docs)
    assert got.count() == odd_docs.count() and set(odd_docs.columns) <= set(got.columns)
    assert lines.remove(odd_docs.where("false")).count() == 0
