"""Token counts of streams that are cut anywhere."""

from __future__ import annotations

import random
import struct

import pytest

from shoplake.llm import token_counts


@pytest.mark.parametrize("seed", range(3))
def test_documents_across_shards(spark, seed):
    rng = random.Random(seed)
    lengths = [rng.choice([0, 1, 3, 40]) for _ in range(60)]
    ids = [x for n in lengths for x in [*(rng.randrange(3, 60_000) for _ in range(n)), 2]] + [9] * seed
    cuts = sorted(rng.choices(range(len(ids)), k=25))  # some shards are empty
    shards = [(f"s{i:03}", struct.pack(f"<{b - a}H", *ids[a:b])) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ids)]))]
    rng.shuffle(shards)
    got = token_counts.count(spark.createDataFrame(shards + [("z", None)], "shard string, tokens binary"), 2).collect()
    assert [g.n_tokens for g in sorted(got)] == lengths + [seed] * (seed > 0)


def test_written_files(spark, tmp_path):
    documents = [[5, 0x0A0D, 512], [], [2 << 8, 0xD800, 0xFFFF]]
    rows = spark.createDataFrame([(struct.pack(f"<{len(d)}H", *d),) for d in documents], "tokens binary").coalesce(1)
    token_counts.write_shard_files(rows, f"{tmp_path}/out", 2)
    shards = token_counts.read_shards(spark, f"{tmp_path}/out")
    assert shards.first().tokens == b"".join(struct.pack(f"<{len(d) + 1}H", *d, 2) for d in documents)
    assert [r.n_tokens for r in token_counts.count(shards, 2).orderBy("document").collect()] == [3, 0, 3]
    assert token_counts.count(shards.where("false"), 2).count() == 0
    blocks = token_counts.read_shards(spark, f"{tmp_path}/out", 4)  # cuts through both long documents
    assert blocks.count() == 5
    assert [(r.document, r.n_tokens) for r in token_counts.count(blocks, 2).orderBy("document").collect()] == [(0, 3), (1, 0), (2, 3)]
