"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import repeats, word_arrays

from tests.llm.conftest import invented


def left_over(texts: dict[int, str | None]) -> list[tuple]:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i : i + 13]), d)
    out = []
    for d, w in words.items():
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for j in range(13)}
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("block", [4 << 20, 2000])
def test_against_all_windows(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(word_arrays, "BLOCK_BYTES", block)
    rng = random.Random(2)
    shared = [invented(rng, n) for n in (12, 13, 14, 40, 90)]
    texts = list(odd_texts)
    for _ in range(80):
        texts.append(" ".join(rng.choice([invented(rng, rng.randrange(1, 30)), rng.choice(shared)]) for _ in range(rng.randrange(1, 6))))
    rng.shuffle(texts)
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([*rows.items(), (None, shared[4])], "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in repeats.remove(docs).collect()]
    assert sorted(r for r in got if r[0] is not None) == left_over(rows)
    assert [r[2] for r in got if r[0] is None] == [0]


def test_repeated_rows_and_empty_table(odd_docs):
    assert repeats.remove(odd_docs).count() == odd_docs.count()
    assert repeats.remove(odd_docs.where("false")).count() == 0
