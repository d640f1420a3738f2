"""Personal data against plain patterns, and terms that reveal it in a small corpus. All of it is made up."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import personal

PLAIN = [
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def plain(text: str) -> list[tuple[int, int, int]]:
    def fits(kind: int, found: str) -> bool:
        digits = [int(d) for d in re.findall("[0-9]", found)]
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and check % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PLAIN) for m in pattern.finditer(text) if fits(kind, m[0]))


@pytest.mark.parametrize("alphabet", ["a@.-1 ", "12.0 -+(", "4539 1-", "é+1 2(3).5@x\n"])
def test_forms_match_plain_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(20_000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
        assert [s[:3] for s in personal.by_form(text)] == plain(text), text


def test_long_texts_take_no_longer_than_their_length():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "a@b" * 10**5, "+1" * 10**5, "Ab " * 10**5):
        personal._scan(text)


def corpus() -> list[tuple]:
    """Texts in which a name stands beside one address only, and a weekday beside many."""
    rng = random.Random(1)
    said = lambda n: " ".join(rng.choice(["the", "river", "was", "seen", "again", "and", "so", "on"]) for _ in range(n))
    texts = [f"{said(30)} by Quillon at quillon@mail.example, {said(9)}." for _ in range(4)]
    texts += [f"{said(30)} on Monday from p{i}@mail.example. {said(9)}" for i in range(20)]
    texts += [f"{said(12)} on Monday {said(12)}" for _ in range(300)]
    copied = f"{said(20)} with Estlow of estlow@mail.example {said(9)}"
    return [(i, t) for i, t in enumerate([*texts, *[copied] * 9, "Quillon came.", None, ""])]


def test_terms_that_reveal(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string").selectExpr("*", "1 as row", "'x' as spans")
    got = {r.doc_id: [(personal.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in personal.find(docs).collect()}
    assert len(got) == docs.count()
    texts = dict(corpus())
    terms = {texts[d][s:e] for d, spans in got.items() for kind, s, e in spans if kind in ("removed", "generalised")}
    assert terms == {"Quillon"}
    alone = next(d for d, t in texts.items() if t == "Quillon came.")
    assert got[alone] == [("removed", 0, 7)] and got[alone + 1] == got[alone + 2] == []

    cleaned = {r.doc_id: r.text for r in personal.clean(docs).collect()}
    assert cleaned[0] == texts[0].replace("Quillon", "").replace("quillon@mail.example", "[email]")
    assert cleaned[alone] == " came." and cleaned[alone + 1] is None and cleaned[30] == texts[30]
    assert personal.clean(docs).columns == docs.columns


def test_odd_rows(spark, odd_docs):
    assert personal.find(odd_docs).count() == odd_docs.count()
    assert personal.find(odd_docs.where("false")).count() == 0
    assert personal.clean(odd_docs).exceptAll(odd_docs).count() == 0
