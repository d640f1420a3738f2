"""The jobs' digest columns against their operators, on the small tables."""

from __future__ import annotations

import hashlib

from shoplake.llm import clusters, jobs, personal


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    got = jobs.personal_data(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        spans = personal.by_form(texts[r.doc_id])
        assert r.base_sha256 == sha256(",".join(f"{personal.KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == kind for s in spans) for kind in range(4)]
        assert len(r.spans.split(",")) >= len(spans)


def test_vectors(spark, sf0001):
    rows = {r.vec_id: r for r in clusters.cluster(spark.read.parquet(f"{sf0001}/embeddings.parquet")).collect()}
    for r in jobs.vector_clusters(spark, sf0001).collect():
        own = rows[r.vec_id]
        assert (r.cluster, r.distance, r.inertia) == (own.cluster, own.distance, own.inertia)
        assert r.centroid_sha256 == sha256(",".join(map(str, own.centroid)))
    labels = {r.vec_id: (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect() if r.label is not None}
    found = jobs.hard_negatives(spark, sf0001).collect()
    assert found and all(r.anchor_id % 100 == 0 and labels[r.anchor_id] == labels[r.positive_id] != labels[r.negative_id] for r in found)
