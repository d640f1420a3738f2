"""Quality statistics against plain Python, and the verdict on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

from shoplake.llm import quality


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_statistics(odd_docs):
    want = sorted((r.doc_id, *statistics(r.text)) for r in odd_docs.collect())
    got = quality.judge(odd_docs, [0.0] * quality.BUCKETS).collect()
    assert sorted(tuple(g)[:7] for g in got) == want
    assert all(g.kept == (not g.base_failed) for g in got)


def test_junk_is_told_from_trusted_text(spark):
    # Invented sentences; the junk has symbols glued to its words.
    plain = [" ".join(f"w{(i * 7 + j * j) % 40}" for j in range(80 + i % 5)) for i in range(60)]
    junk = [" ".join(f"w{(i * 5 + j * j) % 40}%%%" for j in range(80)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, None if i % 2 else 0) for i in range(30)] + [(61, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    trusted = quality.trusted_ids(labels)
    assert trusted.count() == 30
    got = {r.doc_id: r for r in quality.judge(docs, quality.fit(docs, trusted)).collect()}
    assert all(got[i].score > got[60 + j].score for i in range(60) for j in range(20))
    assert not any(got[i].kept for i in range(60, 80))
    assert all(got[i].kept or got[i].base_failed for i in range(60))


def test_no_trusted_documents(odd_docs):
    assert set(quality.fit(odd_docs, odd_docs.select("doc_id").where("false"))) == {0.0}
    assert quality.judge(odd_docs.where("false"), [0.0] * quality.BUCKETS).count() == 0
