"""Fingerprints against exact set similarity, and the edited texts against plain Python."""

from __future__ import annotations

import re

import pytest

from shoplake.llm import fingerprints


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def jaccard(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_and_likeness(odd_docs, odd_texts):
    docs = odd_docs.distinct()
    texts = [t or "" for t in odd_texts]
    got = sorted(fingerprints.compare_edited(docs).collect())
    assert [g.doc_id for g in got] == list(range(len(texts)))
    by_text = {}
    for i, g in enumerate(got):
        after = texts[(i + 1) % len(texts)]
        half = len(texts[i]) // 2
        assert g.n_chars == len(texts[i])
        assert g.edited == texts[i][: len(texts[i]) - half] + after[:half]
        assert g.near_edited == pytest.approx(jaccard(texts[i], g.edited), abs=0.17)
        assert g.near_next == pytest.approx(jaccard(texts[i], after), abs=0.17)
        assert by_text.setdefault(texts[i], g.fingerprint) == g.fingerprint


def test_next_for_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "n"), (3, "c"), (3, "c"), (1, "a"), (9, "z")], "doc_id long, text string")
    got = sorted((r.text, r.next.text) for r in fingerprints.with_next(rows, ["text"]).collect())
    assert got == [("a", "c"), ("c", "c"), ("c", "z"), ("n", "a"), ("z", "n")]
    assert fingerprints.with_next(rows.where("false"), ["text"]).count() == 0
    assert fingerprints.with_next(rows.where("doc_id = 1"), ["text"]).first().next.text == "a"
