"""Small corpora with odd rows, shared by the operators' tests."""

from __future__ import annotations

import random

import pytest

#: Invented words and odd texts for the tests; none of it is real data.
WORDS = ["sand", "river", "Stone", "a", "the", "of", "moon", "é", "naïve", "好", "x#y", "go"]


def invented(rng: random.Random, n: int) -> str:
    """A text of ``n`` invented words with mixed white space."""
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    return [None, "", "   ", "\n\t", "one", "▁ mark ▁", "x" * 3000, "a b a b a b a b", "same text here", "same text here", invented(rng, 6000), *[invented(rng, n) for n in range(1, 60, 4)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with a repeated row, null fields and columns whose names an operator might use."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["web", "book", None, "Ä"][i % 4], 1, "x") for i, t in enumerate(odd_texts)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, ids string")
