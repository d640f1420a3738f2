"""Phrase counts against brute force, and held-out accuracy on the documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import jobs, language


def phrases(text: str, reference: str) -> int:
    """Longest matches from left to right, one more for the last."""
    n, i = 1, 0
    while i < len(text):
        size = 1
        while i + size <= len(text) and text[i : i + size] in reference:
            size += 1
        if i + size > len(text):
            break
        n += 1
        i += max(1, size - 1)
    return n


def test_phrases():
    references = {"a": "the cat sat on the mat and the rat ran", "b": "der hund und die katze sind da"}
    parser = language.Parser(references)
    texts = ["the rat and the cat", "die katze und der hund", "tatata the"]
    cost, has_letter = parser.phrases(texts)
    assert has_letter.all()
    for k, reference in enumerate(references.values()):
        for i, t in enumerate(texts):
            assert cost[k][i] * len(t) / parser.bits[k] == pytest.approx(phrases(t, reference), abs=1.01)
    assert parser.predict(texts[:2] + [None, "", "12 !", "the " * 400])[0] == ["a", "b", "und", "und", "und", "a"]


def test_scripts_with_many_letters():
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(400)]
    # Made-up languages: the same letters, in other words.
    words = {k: ["".join(rng.choices(letters, k=3)) for _ in range(300)] for k in "ab"}
    parser = language.Parser({k: "".join(rng.choices(w, k=2000)) for k, w in words.items()})
    texts = ["".join(rng.choices(words[k], k=30)) for k in "abab"]
    languages, lead = parser.predict(texts)
    assert languages == list("abab") and lead.min() > 0.3


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_odd_rows(odd_docs):
    got = language.identify(odd_docs, language.learn(odd_docs)).collect()
    assert len(got) == odd_docs.count()
    assert all(0 <= g.score <= 1 for g in got)
    assert {g.lang_pred for g in language.identify(odd_docs, {}).collect()} == {"und"}
    assert language.learn(odd_docs.where("false")) == {}
