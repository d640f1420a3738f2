"""Passages that documents share with earlier ones, found by seed and extend.

Two equal windows of 13 words hold the same five-word runs, so the run of least
hash is the same in both: it is the window's seed. Documents are joined on the
seeds they have in common; only there are whole windows hashed and joined, each
with the first document that has it. Neighbouring windows that repeat make up a
maximal repeat, and its words are removed from the later document.

Text is shuffled once. Of a seed or window that many documents hold, each block
of documents sends one row, which carries the block's other places with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import word_arrays

SHARED = 13
SEED = 5
_PLACES = "key long, doc_id long, at int, others array<struct<doc_id: long, at: int>>"
_OTHERS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))


def _seeded(words: word_arrays.Words, shared: int) -> tuple[word_arrays.Spans, np.ndarray, np.ndarray, np.ndarray]:
    """(spans, document of each word, starts of the windows inside a document, the seed's place for each)."""
    doc = words.doc_of_word()
    spans = word_arrays.Spans(words.hashes())
    n = len(doc) - shared + 1
    if n <= 0:
        return spans, doc, np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(doc) - SEED + 1)
    runs = spans.hash(at, at + SEED)
    start = np.flatnonzero(doc[:n] == doc[shared - 1 :])
    return spans, doc, start, start + sliding_window_view(runs, shared - SEED + 1)[start].argmin(axis=1)


def _rows(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One row per key, its first place by document id, with any other places in ``others``."""
    order = np.lexsort((at, ids, keys))
    keys, ids, at = keys[order], ids[order], at[order].astype(np.int32)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    bounds = np.cumsum(np.concatenate([[0], (~first).astype(np.int64)]))
    heads = np.append(np.flatnonzero(first), len(keys))
    offsets = bounds[heads].astype(np.int32)
    places = pa.StructArray.from_arrays([pa.array(ids[~first]), pa.array(at[~first])], fields=list(_OTHERS.value_type))
    none = pa.array(np.diff(offsets) == 0)
    others = pa.ListArray.from_arrays(pa.array(offsets), places, type=_OTHERS, mask=none) if len(none) else pa.array([], _OTHERS)
    rows = pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(ids[first]), pa.array(at[first]), others], ["key", "doc_id", "at", "others"])
    return rows.take(pa.array(np.argsort(order[first])))  # in order of the text, which the shuffle compresses better


def _places(rows: DataFrame) -> DataFrame:
    """One row per place (doc_id, at, first_id) of every key that more than one document holds."""
    last = F.greatest("doc_id", F.array_max(F.col("others.doc_id")))
    all_rows = Window.partitionBy("key")
    shared = rows.select("doc_id", "at", "others", F.min("doc_id").over(all_rows).alias("first_id"), F.max(last).over(all_rows).alias("last_id")).where("first_id < last_id")
    every = F.concat(F.array(F.struct("doc_id", "at")), F.coalesce("others", F.array().cast("array<struct<doc_id: bigint, at: int>>")))
    return shared.select("first_id", F.inline(every))


def _by_document(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("at").alias(name))


def remove(docs: DataFrame, shared: int = SHARED, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Words left of each document: doc_id, n_words, n_removed, kept (the words, one space between).

    A word goes if a window of ``shared`` words around it also starts in a
    document with a smaller id; windows are looked up in the texts as they are
    given. A null text has no words. Rows with equal ids don't remove each
    other's words, and rows without an id lose none and remove none.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, words in word_arrays.blocks(batch.column(1)):
                spans, doc, _, seed = _seeded(words, shared)
                seed = np.unique(seed)
                yield _rows(spans.hash(seed, seed + SEED), ids[doc[seed] + lo], seed - words.first[doc[seed]])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Left to here, so that both joins read the same shuffle of the texts.
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            hits = batch.column(2)
            for lo, words in word_arrays.blocks(batch.column(1)):
                spans, doc, start, seed = _seeded(words, shared)
                marked = _marked(words, hits.slice(lo, len(words.first) - 1))
                start = start[marked[seed]]
                yield _rows(spans.hash(start, start + shared), ids[doc[start] + lo], start - words.first[doc[start]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, words in word_arrays.blocks(batch.column(1)):
                n = len(words.first) - 1
                begins = _marked(words, batch.column(2).slice(lo, n)).astype(np.int64)
                total = np.concatenate([[0], np.cumsum(begins)])
                at = np.arange(len(begins))
                gone = total[at + 1] > total[np.maximum(at + 1 - shared, words.first[words.doc_of_word()])]
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                kept = _joined(words, ~gone)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, n), pa.array(np.diff(words.first)), pa.array(removed), kept], ["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    found = _by_document(_places(rows.where("doc_id is not null").mapInArrow(seeds, _PLACES)), "hits")
    seeded = rows.join(found, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "hits")
    repeated = _by_document(_places(seeded.mapInArrow(windows, _PLACES)).where("doc_id > first_id"), "begins")
    marked = rows.join(repeated, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "begins")
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _marked(words: word_arrays.Words, places: pa.ListArray) -> np.ndarray:
    """Which words of the block are listed, by their place in the document."""
    out = np.zeros(int(words.first[-1]), bool)
    lists = places.fill_null([]) if places.null_count else places
    counts = np.diff(lists.offsets.to_numpy())
    out[lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], counts)] = True
    return out


def _joined(words: word_arrays.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document, one space between."""
    size = words.end - words.start
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start[keep]] += 1
    edges[words.end[keep]] -= 1  # words of two documents may touch
    chosen = np.cumsum(edges[:-1], dtype=np.int8) > 0
    # Each kept word and one place after it; the last of a document gives its place up.
    length = np.where(keep, size + 1, 0)
    total = np.concatenate([[0], np.cumsum(length)])
    out = np.full(total[-1], 0x20, np.uint8)
    begin = total[:-1][keep]
    target = np.ones(total[-1], bool)
    target[begin + size[keep]] = False
    out[target] = words.data[chosen]
    ends = total[words.first]
    filled = np.diff(ends) > 0
    target[:] = True
    target[ends[1:][filled] - 1] = False
    bounds = ends - np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out[target])])

