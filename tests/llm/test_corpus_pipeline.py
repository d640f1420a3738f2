"""The whole pipeline on the small documents table and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # The odd rows are made up: nulls, a repeated row and an empty text.
    odd = spark.createDataFrame([(None, "word " * 60, None, None, None), (10**6, None, "en", "a", 0), (10**6 + 1, "", None, "b", 0)], docs.schema)
    rows, counts = docs.union(odd).union(docs.limit(1)), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, sf0001).checkpoint()
        if name != "encoding":
            assert out.columns == docs.columns
        counts.append(out.count())
        rows = out
    assert counts[0] >= counts[1] >= counts[2] > 0 and counts[3] == counts[4] > 0
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "ids", "text"]


def test_null_and_repeated_ids_keep_their_texts(spark, sf0001):
    """Three different texts, two under one id and one without, pass the stages after the quality rules; all made up."""
    text = lambda word: " ".join(f"{word}{i}" for i in range(80))
    rows = [(7, text("a"), "en", "s", 0), (7, text("b"), "en", "s", 0), (None, text("c"), "en", "s", 0), (8, text("a"), "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert {(r.doc_id, r.text) for r in docs.collect()} == {r[:2] for r in rows[:3]}, name
