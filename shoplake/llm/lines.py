"""Lines that repeat, exactly or up to two edits, kept only where they come first.

An edit replaces, adds or leaves out a unit: a word, or a character in lines of
few words, which also covers scripts without spaces. Lines up to two edits apart
are equal once up to two units are left out of each, so they are joined on
hashes of what is left. Two observations keep these variants few. Two edits
leave one of three parts of a line as it was, so only lines that share a part
with another line are varied. And the first edit is where a line parts from
another with the same beginning, the last where it parts from one with the same
end, so only units at such places are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import word_arrays
from shoplake.session import checkpoint_root, scratch_dir, store

#: Lines of fewer words are compared by characters.
LEAST_WORDS = 8
#: Lines of fewer characters are compared exactly: in them one character is a large part.
LEAST_CHARS = 8
#: Edits between two lines that count as repeated, at most.
EDITS = 2
#: Variants of lines made at once.
VARIANTS = 1 << 19
_FRONT, _BACK, _MIDDLE = 0, 1, 2
#: How variants with equal forms are matched: all with each other, or the two sides of a pair.
_ALL, _LONG, _SHORT = 0, 1, 2


def _lines(words: word_arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end, document, number) of every line that has a word."""
    breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    doc = words.doc_of_word()
    number = breaks[words.start] - breaks[words.bounds[doc]]
    new = np.ones(len(doc), bool)
    new[1:] = (number[1:] != number[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    return start, np.append(start[1:], len(doc))[: len(start)], doc[start], number[start]


def _units(words: word_arrays.Words, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each unit, first unit, end) of the lines that hold the words from ``start`` to ``end``.

    White space between the words of a line that is compared by characters is one character.
    """
    few = np.repeat(end - start < LEAST_WORDS, end - start)
    opens = np.zeros(len(words.start), bool)
    opens[start] = True
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[few]] += 1
    edge[words.end[few]] -= 1
    chars = np.flatnonzero((np.cumsum(edge[:-1], dtype=np.int8) > 0) & ((words.data & 0xC0) != 0x80))
    padded = np.concatenate([words.data, np.zeros(4, np.uint8)]).astype(np.uint64)
    lead = words.data[chars]
    code = padded[chars]
    for i, least in enumerate((0xC0, 0xE0, 0xF0), 1):
        code |= np.where(lead >= least, padded[chars + i], np.uint64(0)) << np.uint64(8 * i)
    spaces = words.start[few & ~opens] - 1
    at = np.concatenate([words.start[~few], chars, spaces])
    values = np.concatenate([hashes[~few], word_arrays.mix(code + np.uint64(1 << 40)), np.full(len(spaces), word_arrays.mix(np.array([1 << 41], np.uint64))[0])])
    order = np.argsort(at, kind="stable")
    first = np.searchsorted(at[order], words.start[start])
    return values[order], first, np.append(first[1:], len(at))[: len(first)]


def _part(n: np.ndarray) -> np.ndarray:
    """The largest power of two up to a third of what two edits leave of ``n`` units."""
    return 1 << (np.frexp(np.maximum((n - EDITS) // (EDITS + 1), 1).astype(np.float64))[1] - 1).astype(np.int64)


def _parts(spans: word_arrays.Spans, start: np.ndarray, end: np.ndarray) -> pa.ListArray:
    """Keys of the beginning, end and middle that a line may share with one up to two edits away; the last two bits say which.

    A pair is compared on the part of its shorter line, which may be the other.
    One edit before the middle moves it by a unit at most, so two places are taken.
    """
    n = end - start
    lines, keys = [], []
    for less in range(EDITS + 1):
        size = _part(n - less)
        i = np.flatnonzero((n - less >= LEAST_CHARS) & ((less == 0) | (size != _part(n - less + 1))))
        size, lo, hi = size[i], start[i], end[i]
        centre = lo + (n[i] - size) // 2
        for kind, at in ((_FRONT, lo), (_BACK, hi - size), (_MIDDLE, centre), (_MIDDLE, centre + 1)):
            lines.append(i)
            keys.append(word_arrays.mix(spans.hash(at, at + size) + np.uint64(kind)) & ~np.uint64(3) | np.uint64(kind))
    lines, keys = np.concatenate(lines), np.concatenate(keys)
    order = np.argsort(lines, kind="stable")
    offsets = np.searchsorted(lines[order], np.arange(len(n) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, words in word_arrays.blocks(batch.column(1)):
            hashes = words.hashes()
            start, end, doc, number = _lines(words)
            key = word_arrays.Spans(hashes).hash(start, end).view(np.int64)
            units, first, last = _units(words, start, end, hashes)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + lo)), pa.array(number.astype(np.int32)), pa.array(key), _parts(word_arrays.Spans(units), first, last)], ["doc_id", "line", "key", "parts"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, line, shared, text) for the wanted (line, key, shared) of each document."""
    kinds = {"key": pa.int64(), "doc_id": pa.int64(), "line": pa.int32(), "shared": pa.int32(), "text": pa.string()}
    for batch in batches:
        rows = []
        for d, t, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            own = t.split("\n")
            rows += [(w["key"], d, w["line"], w["shared"], own[w["line"]]) for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds.values())], list(kinds))


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each entry, repeated ``count`` times, and the number of each repetition from 0."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(edge, next, key, place): each beginning and end of a line, half the hash of the unit that follows it, and its length, negative for ends.

    A line that shares no first part with another parts from it within that part.
    """
    for batch in batches:
        shared = batch.column(1).to_numpy()
        for lo, words in word_arrays.blocks(batch.column(2)):
            start, end, doc, _ = _lines(words)
            units, first, last = _units(words, start, end, words.hashes())
            spans, n = word_arrays.Spans(units), last - first
            for kind in (_FRONT, _BACK):
                most = np.where(shared[doc + lo] >> kind & 1, n, np.minimum(_part(n), n))
                line, size = _spread(most)
                size += 1
                a, b = (first[line], first[line] + size) if kind == _FRONT else (last[line] - size, last[line])
                following = units[np.minimum(b, len(units) - 1)] if kind == _FRONT else units[np.maximum(a - 1, 0)]
                following = np.where(size == n[line], np.uint64(0), following)
                edge = word_arrays.mix(spans.hash(a, b) + np.uint64(kind))
                yield pa.RecordBatch.from_arrays([pa.array(edge.view(np.int64)), pa.array(following.astype(np.uint32).view(np.int32)), batch.column(0).take(pa.array(doc[line] + lo)), pa.array((size if kind == _FRONT else -size).astype(np.int32))], ["edge", "next", "key", "place"])


def _intact(one: np.ndarray, other: np.ndarray, n: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether a line of ``n`` units without these two still has a part that it shares with another line."""
    size = _part(n - EDITS)
    centre = (n - size) // 2
    front, back = one >= size, n - 1 - other >= size
    middle = (one <= centre) & (other >= centre + size)
    return front & (shared >> _FRONT & 1 > 0) | back & (shared >> _BACK & 1 > 0) | middle & (shared >> _MIDDLE & 1 > 0)


def _variants(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """(form, one, other, doc_id, line): a hash of each line without up to ``edits`` units, and the places of these, -1 for none."""

    def rows(batch, own, form, one, other):
        places = [np.broadcast_to(p, len(own)).astype(np.int32) for p in (one, other)]
        return pa.RecordBatch.from_arrays([pa.array(form.view(np.int64)), *map(pa.array, places), *[batch.column(i).take(pa.array(own)) for i in (1, 2)]], ["form", "one", "other", "doc_id", "line"])

    for batch in batches:
        places, shared = batch.column(4).to_pylist(), batch.column(5).to_numpy()
        for lo, words in word_arrays.blocks(batch.column(3)):
            start, end, doc, _ = _lines(words)
            units, first, last = _units(words, start, end, words.hashes())
            spans, own = word_arrays.Spans(units), doc + lo
            yield rows(batch, own, spans.hash(first, last), -1, -1)
            fronts = [[0, *(p for p in places[o] or () if 0 < p < n)] for o, n in zip(own, last - first)]
            backs = [[n - 1, *(n - 1 + p for p in places[o] or () if -n < p < 0)] for o, n in zip(own, last - first)]

            either = [sorted({*f, *b}) for f, b in zip(fronts, backs)]
            line = np.repeat(np.arange(len(own)), [len(e) for e in either])
            at = np.array([p for e in either for p in e], np.int64)
            yield rows(batch, own[line], spans.without(first[line], last[line], first[line] + at), at, -1)
            if edits == 1:
                continue

            line = np.repeat(np.arange(len(own)), [len(f) for f in fronts])
            i = np.array([p for f in fronts for p in f], np.int64)
            size = np.array([len(b) for b in backs], np.int64)
            offset, back = np.cumsum(size) - size, np.array([p for b in backs for p in b], np.int64)
            made = np.cumsum(size[line] + 1)
            cuts = np.unique([0, *np.searchsorted(made, np.arange(VARIANTS, made[-1] if len(made) else 0, VARIANTS)), len(line)])
            for a, b in zip(cuts[:-1], cuts[1:]):
                of, nth = _spread(size[line[a:b]] + 1)
                ln, one = line[a:b][of], i[a:b][of]
                # After the last of the backs comes the next unit: two neighbours may be left out where ends overlap.
                other = np.where(nth < size[ln], back[np.minimum(offset[ln] + nth, len(back) - 1)], one + 1)
                n = (last - first)[ln]
                ok = (other > one) & (other < n) & _intact(one, other, n, shared[own[ln]])
                ln, one, other = ln[ok], one[ok], other[ok]
                yield rows(batch, own[ln], spans.without_two(first[ln], last[ln], first[ln] + one, first[ln] + other), one, other)


def _matches(edits: int) -> Column:
    """The keys by which a form may match equal ones, and its side there: what makes lines with equal forms near."""

    def keys(*pairs: tuple[Column, int]) -> Column:
        return F.array(*[F.struct(key.cast("long").alias("key"), F.lit(side).alias("side")) for key, side in pairs])

    one, other, none = F.col("one"), F.col("other"), F.lit(0)
    if edits == 1:  # one left out; one replaced
        single = keys((none, _LONG), (one + 1, _ALL))
    else:  # one left out; one replaced, or moved; one replaced, and one left out of the other line
        single = keys((none, _LONG), (none + 1, _ALL), (one + 2, _SHORT))
    both = F.shiftleft((one + 1).cast("long"), 32) + other
    double = keys((both, _ALL), (none, _LONG), (one + 2, _LONG), (other + 1, _LONG))
    return F.when(one < 0, keys((none, _SHORT))).when(other < 0, single).otherwise(double)


def within(a: list[str] | str, b: list[str] | str, edits: int) -> bool:
    """Whether at most ``edits`` units replaced, added or left out turn ``a`` into ``b``."""
    short = min(len(a), len(b))
    front = next((i for i in range(short) if a[i] != b[i]), short)
    back = next((i for i in range(short - front) if a[-1 - i] != b[-1 - i]), short - front)
    a, b = a[front : len(a) - back], b[front : len(b) - back]
    if max(len(a), len(b)) <= edits:
        return True
    return edits > 0 and abs(len(a) - len(b)) <= edits and any(within(x, y, edits - 1) for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:])))


def near(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether two different lines count as repeated."""
    sides = [t.encode().split() for t in (a, b)]
    if max(map(len, sides)) < LEAST_WORDS:
        sides = [b" ".join(s).decode() for s in sides]
        return min(map(len, sides)) >= LEAST_CHARS and within(*sides, edits)
    return min(map(len, sides)) >= LEAST_WORDS and within(*sides, edits)


def repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", edits: int = EDITS) -> DataFrame:
    """(doc_id, lines): numbers, from 0, of each document's lines that an earlier line makes superfluous.

    Lines are compared by their words, so white space doesn't matter, and come
    in order of document id and place. A line goes if an earlier one is equal
    or up to ``edits`` edits away, whether or not that one stays: edits of words
    where both have ``LEAST_WORDS`` words, of characters where both have fewer
    and ``LEAST_CHARS`` characters. ``edits`` is 0, 1 or 2. Lines without a word never go. Documents with nothing to
    remove, or without an id, are not listed; rows with equal ids count once.
    """
    if not 0 <= edits <= EDITS:
        raise ValueError(f"edits must be from 0 to {EDITS}, not {edits}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    at = scratch_dir(spark, "lines")

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).where("doc_id is not null")
    lines = store(rows.mapInArrow(_found, "doc_id long, line int, key long, parts array<long>"), f"{at}/found")
    firsts = store(
        lines.groupBy("key").agg(F.min(F.struct("doc_id", "line", "parts")).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("key", "first.*", "n"), f"{at}/firsts",
    )
    # Equal parts, edges and forms meet once: windows over one exchange find what differs or matches there.
    parts = firsts.where(F.lit(edits > 0)).select("key", F.explode("parts").alias("part"))
    met = Window.partitionBy("part")
    twins = parts.select("key", "part", (F.min("key").over(met) < F.max("key").over(met)).alias("twins")).where("twins")
    sharing = twins.groupBy("key").agg(F.bit_or(F.expr("shiftleft(1, cast(part & 3 as int))")).alias("shared"))
    wanted = firsts.join(sharing, "key").groupBy("doc_id").agg(F.collect_list(F.struct("line", "key", "shared")).alias("wanted"))
    texts = store(rows.dropDuplicates(["doc_id"]).join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_texts, "key long, doc_id long, line int, shared int, text string"), f"{at}/texts")

    edges = texts.select("key", "shared", "text").mapInArrow(_edges, "edge long, next int, key long, place int")
    met = Window.partitionBy("edge")
    forks = edges.select("key", "place", (F.min("next").over(met) < F.max("next").over(met)).alias("forks")).where("forks")
    places = forks.groupBy("key").agg(F.collect_list("place").alias("places"))
    varied = texts.join(places, "key", "left").select("key", "doc_id", "line", "text", "places", "shared").mapInArrow(lambda batches: _variants(batches, edits), "form long, one int, other int, doc_id long, line int")
    repeats = varied.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("form"))).where("n > 1")
    order = F.struct("doc_id", "line")
    sided = repeats.select("form", order.alias("at"), F.inline(_matches(edits)))
    met = Window.partitionBy("form", "key")
    first = lambda side: F.min(F.when(F.col("side") == side, F.col("at"))).over(met)
    other = F.when(F.col("side") == _ALL, first(_ALL)).when(F.col("side") == _LONG, first(_SHORT)).otherwise(first(_LONG))
    pairs = sided.select("at", other.alias("earlier")).where("earlier < at").distinct()
    sides = pairs.join(texts.select(order.alias("at"), "key", F.col("text").alias("own")), "at").join(texts.select(order.alias("earlier"), F.col("text").alias("other")), "earlier")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = pa.array([near(a, b, edits) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(close)], ["key"])

    gone = store(sides.select("key", "own", "other").mapInArrow(verified, "key long").distinct(), f"{at}/near")

    judged = firsts.join(gone.withColumn("near", F.lit(True)), "key", "left").where("n > 1 or near").select("key", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), "near")
    extra = lines.join(judged, "key").where("near or doc_id <> first_doc or line <> first_line")
    return extra.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove(docs: DataFrame, text: str = "text", key: str = "doc_id", edits: int = EDITS) -> DataFrame:
    """``docs`` without the repeated lines, and with ``n_lines`` and ``n_removed``.

    The text of a document without any such line is left as it is, null included.
    """
    found = repeated(docs, text, key, edits).select(F.col("doc_id").alias("of_"), F.col("lines").alias("gone_"))
    joined = docs.join(found, docs[key] == F.col("of_"), "left")
    all_lines = F.split(F.col(text), "\n", -1)
    # Both lists are in order; array_contains looks through the few removed numbers of one document.
    kept = F.array_join(F.filter(all_lines, lambda x, i: ~F.array_contains("gone_", i)), "\n")
    others = [docs[c] for c in docs.columns if c not in (text, "n_lines", "n_removed")]
    return joined.select(
        *others, F.when(F.col("gone_").isNull(), docs[text]).otherwise(kept).alias(text),
        F.coalesce(F.size(all_lines), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone_"), F.lit(0)).cast("long").alias("n_removed"),
    )
