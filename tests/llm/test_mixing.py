"""The source mix against a direct computation."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from shoplake.llm import mixing


def share_out(sizes: dict, weights: dict) -> dict:
    """Targets by giving out the excess of limited sources again and again."""
    target = dict.fromkeys(sizes, 0.0)
    left, open_ = float(sum(sizes.values())), set(sizes)
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("range_rows", [50_000, 2])
def test_mix_meets_targets(odd_docs, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rows = odd_docs.collect()
    sizes, words = defaultdict(int), []
    for r in rows:
        words.append(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
        sizes[r.source] += words[-1]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = share_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    got = mixing.mix(odd_docs, (5, 2, 1)).collect()
    assert len(got) == len(rows)
    source = {r.doc_id: r.source for r in rows}
    taken = defaultdict(int)
    for g in got:
        s = source[g.doc_id]
        assert g.source_size == sizes[s] and g.target == pytest.approx(want[s])
        assert 0 <= g.taken <= 3 * g.size
        taken[s] += g.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(got) == sorted(mixing.mix(odd_docs.repartition(5), (5, 2, 1)).collect())
    assert sum(taken.values()) <= math.fsum(want.values())


def test_empty_table(odd_docs):
    assert mixing.mix(odd_docs.where("false"), (5, 2, 1)).count() == 0
