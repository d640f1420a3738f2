"""Personal data: addresses and numbers found by their form, and terms that give them away.

Removing an e-mail address doesn't hide a person whose name stands beside it in
every text. How strongly a term reveals an address or number is estimated from
the corpus: their pointwise mutual information, as a share of the information
that the address itself carries. At 1 whoever reads the term knows the address as
surely as if it stood there. Terms above one threshold are removed, those above a
lower one are generalised to their sort.

Terms are words that may name something: those with a capital or a digit first.
One that only opens sentences near an address is no evidence, nor are copies of
one text: the words before a term and its address must differ from case to case.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_dir

#: Sorts of spans: the first four go by form, the last two by what they reveal.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
#: Shares of an address's information from which on a term is removed or generalised.
REMOVE, GENERALISE = 0.9, 0.7
#: Characters between a term and an address that it may belong to, and those compared before both.
REACH, BEFORE = 80, 60

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"(?<!\w)[^\W_a-zß-öø-ÿ]\w+")
_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses; the part before each @ is looked for backwards, so long words cost nothing."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def by_form(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of addresses and numbers, in order; those of one kind don't overlap."""
    found = [(start, 0, end, text[start:end].lower()) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end(), m[0]) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _DIGITS.sub("", m[0])
            if least <= len(digits) <= most and (kind != 2 or luhn(digits)):
                found.append((m.start(), kind, m.end(), digits))
    return sorted(found)


def _scan(text: str) -> tuple[list, list, list]:
    """Spans by form, terms outside them (start, term), and pairs (value, term, crc of the words before both)."""
    spans, terms, middle, covered = by_form(text), [], [], 0
    ahead = iter([*spans, (len(text), 0, len(text), "")])
    start, _, end, _ = next(ahead)
    for m in _TERM.finditer(text):
        at = m.start()
        while end <= at:
            start, _, end, _ = next(ahead)
        if m.end() > start:
            continue
        terms.append((at, m[0]))
        if at > 1 and text[at - 1] == " " and text[at - 2] not in ".!?:\n ":
            middle.append((at, m[0]))
    pairs = []
    for start, kind, end, value in spans:
        for at, term in middle[bisect_left(middle, (start - REACH,)) : bisect_left(middle, (end + REACH,))]:
            first = min(start, at)
            pairs.append((f"{kind}{value}", term, zlib.crc32(text[max(first - BEFORE, 0) : first].encode(errors="replace"))))
    return spans, terms, pairs


_SPAN = "start: int, kind: int, end: int"
_SCANNED = f"row long, doc_id long, crc long, spans array<struct<{_SPAN}, value: string>>, terms array<struct<start: int, term: string>>, pairs array<struct<value: string, term: string, before: long>>"
_LISTS = [
    pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())])),
    pa.list_(pa.struct([("start", pa.int32()), ("term", pa.string())])),
    pa.list_(pa.struct([("value", pa.string()), ("term", pa.string()), ("before", pa.int64())])),
]


def _scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Few texts at a time: a batch of long ones holds many terms.
        for lo in range(0, batch.num_rows, 512):
            part = batch.slice(lo, 512)
            found = [_scan(t or "") for t in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *[pa.array(c, k) for c, k in zip(zip(*found), _LISTS)]], ["row", "doc_id", "crc", "spans", "terms", "pairs"])


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What each text holds: spans by form, terms, and terms near a span; written down once."""
    at = scratch_dir(docs.sparkSession, "personal")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].cast("long").alias("doc_id"), F.xxhash64(docs[text]).alias("crc"), docs[text].alias("text"))
    rows.mapInArrow(_scan_all, _SCANNED).write.parquet(at)
    return docs.sparkSession.read.parquet(at)


def revealing(scanned: DataFrame) -> DataFrame:
    """(term, share): the terms that reveal an address or number, and how much of its information at most.

    A pair counts if two texts or more hold it and no more than half of them
    have the same words before it.
    """
    total = scanned.count()
    by_value = scanned.select(F.explode(F.array_distinct(F.transform("spans", lambda s: F.concat(s["kind"].cast("string"), s["value"])))).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    by_term = scanned.select(F.explode(F.array_distinct("terms.term")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    near = scanned.select(F.inline(F.array_distinct("pairs")), "row")
    cases = near.groupBy("value", "term", "before").agg(F.count_distinct("row").alias("n"))
    pairs = cases.groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.max("n").alias("alike")).where("n_both > 1 and 2 * alike <= n_both")
    known = pairs.join(by_value, "value").join(by_term, "term").where(F.col("n_value") < total)
    both = F.least("n_both", "n_value", "n_term")
    share = F.log(F.lit(float(total)) * both / F.col("n_value") / F.col("n_term")) / F.log(F.lit(float(total)) / F.col("n_value"))
    return known.groupBy("term").agg(F.max(share).alias("share")).where(F.col("share") >= GENERALISE)


def find(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, crc, spans): where each text holds personal data, in order of place and kind.

    ``spans`` are structs of start, kind (place in ``KINDS``) and end, in code
    points, the end exclusive; ``crc`` is xxhash64 of the text. Null and empty
    texts have none. Each row gives one, also with a null or repeated id.
    """
    scanned = scan(docs, text, key)
    terms = scanned.select("row", F.inline("terms"))
    kind = F.when(F.col("share") >= REMOVE, 4).otherwise(5)
    told = terms.join(revealing(scanned), "term").select("row", F.struct("start", kind.alias("kind"), (F.col("start") + F.char_length("term")).alias("end")).alias("span"))
    by_row = told.groupBy("row").agg(F.collect_list("span").alias("told"))
    form = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    every = F.sort_array(F.when(F.col("told").isNull(), form).otherwise(F.concat(form, "told")))
    return scanned.select("row", "doc_id", "crc", "spans").join(by_row, "row", "left").select("doc_id", "crc", every.alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def clean(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without personal data in the text.

    Addresses and numbers give way to their kind in brackets, generalised terms
    to ``[name]`` or ``[number]``, and removed terms to nothing.
    """
    found = find(docs, text, key).where(F.size("spans") > 0).dropDuplicates(["doc_id", "crc"]).select(F.col("doc_id").alias("of_"), F.col("crc").alias("crc_"), F.col("spans").alias("spans_"))
    joined = docs.join(found, docs[key].cast("long").eqNullSafe(F.col("of_")) & (F.xxhash64(docs[text]) == F.col("crc_")), "left")
    marks = [F.lit(f"[{kind}]") for kind in KINDS[:4]] + [F.lit("")]

    def replaced(done: Column, s: Column) -> Column:
        sort = F.when(F.substring(docs[text], s["start"] + 1, F.lit(1)).rlike(r"^\d"), "[number]").otherwise("[name]")
        inner = F.coalesce(F.get(F.array(*marks), s["kind"]), sort)
        between = F.substring(docs[text], done["end"] + 1, s["start"] - done["end"])
        # Of overlapping spans the later adds nothing but its end.
        out = F.when(s["start"] < done["end"], done["out"]).otherwise(F.concat(done["out"], between, inner))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), out.alias("out"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))
    whole = F.aggregate("spans_", start, replaced, lambda done: F.concat(done["out"], F.substring(docs[text], done["end"] + 1, F.char_length(docs[text]))))
    return joined.select(*[F.when(F.col("spans_").isNull(), docs[c]).otherwise(whole).alias(c) if c == text else docs[c] for c in docs.columns])
