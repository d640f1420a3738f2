"""Groups of near-copies against all pairs of full sets."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import near_copies

from tests.llm.conftest import invented


def shingles(text: str | None) -> set:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {d: shingles(t) for d, t in texts.items()}
    part = {d: d for d in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    return {d: (len(sets[d]), part[d]) for d in texts}


@pytest.mark.parametrize("small, block, size", [(32, 2048, 1 << 24), (1, 3, 1 << 24), (1, 2048, 3000)])
def test_against_all_pairs(spark, odd_texts, monkeypatch, small, block, size):
    monkeypatch.setattr(near_copies, "SMALL_BAND", small)
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", size)
    rng = random.Random(8)
    texts = list(odd_texts)
    for _ in range(6):  # chains of growing distance from a first text
        words = invented(rng, 150).split()
        for _ in range(14):
            texts.append(" ".join(words))
            for _ in range(rng.choice([1, 2, 4])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    rng.shuffle(texts)
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([*rows.items(), (3, rows[3]), (None, "no id")], "doc_id long, text string")
    got = near_copies.groups(docs).collect()
    want = brute_force(rows)
    assert len(got) == len(rows) + 2
    assert {g.doc_id: (g.n_shingles, g.component_id) for g in got if g.doc_id is not None} == want
    assert all(g.kept == (g.doc_id == g.component_id) for g in got)


def test_empty_table(odd_docs):
    assert near_copies.groups(odd_docs.where("false")).count() == 0
