"""SentencePiece encoding and decoding with a table of distinct chunks.

In a vocabulary whose pieces hold the white-space marker only in front, no
piece spans from a word into the next marker. A text is then the sequence of
its chunks, each a run of spaces and what follows it, and every chunk is
segmented alone. Texts repeat their words, so each batch segments its distinct
chunks once and puts the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shoplake.llm import word_arrays

MARK = "▁"
#: Marked text segmented at once; a longer document is a batch of its own.
BATCH_BYTES = 4 << 20
#: Distinct chunks handed to the library at once, whose answers are Python lists.
CHUNKS = 1 << 14
#: Ids decoded at once, save those of a single longer document.
IDS = 1 << 20


def read_model(path: str) -> bytes:
    """The model file's bytes, under a megabyte for common vocabularies, which go to the tasks with the code."""
    with open(path, "rb") as f:
        return f.read()


class ChunkCodec:
    """Encodes and decodes Arrow columns exactly as the library does text by text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.whole = any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or self.model.Normalize(" a  b\tＡ ") != f"{MARK}{MARK}a{MARK}{MARK}b\tＡ{MARK}"
        self.mark_id = self.model.piece_to_id(MARK)
        surfaces = [self._surface(i, p) for i, p in enumerate(pieces)]
        self.surfaces = pa.array(surfaces, pa.binary())

    def _surface(self, i: int, piece: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return self.model.decode([i]).encode() if self.model.is_unknown(i) else piece.replace(MARK, " ").encode()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text counts as empty and has none."""
        texts = texts.fill_null("")
        if self.whole:  # a vocabulary or normaliser for which chunks don't stand alone
            return pa.array(self.model.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32()))
        texts = pc.replace_substring(texts, MARK, " ")
        marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        return pa.concat_arrays([self._encode_marked(x) for x in _slices(marked, BATCH_BYTES)]) if len(marked) else pa.array([], pa.list_(pa.int32()))

    def _encode_marked(self, marked: pa.Array) -> pa.ListArray:
        data, bounds = word_arrays.flat(marked)
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begins).astype(np.int32)
        ends = np.append(start, np.int32(len(data)))
        chunks = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        segmented = pa.concat_arrays([self._segmented(chunks.dictionary.slice(i, CHUNKS)) for i in range(0, max(1, len(chunks.dictionary)), CHUNKS)])
        ids = segmented.take(chunks.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(start, bounds)]
        return pa.ListArray.from_arrays(pa.array(offsets), ids.values)

    def _segmented(self, chunks: pa.Array) -> pa.ListArray:
        """The ids of each chunk, which begins with a space."""
        texts = [x[1:].decode() for x in chunks.to_pylist()]  # the library adds the first marker itself
        return pa.array([x or [self.mark_id] for x in self.model.encode(texts, num_threads=1)], pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        parts = pa.ListArray.from_arrays(ids.offsets, pc.take(self.surfaces, ids.values))
        try:
            text = pc.binary_join(parts, b"").cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that form no character
            return pa.array([self.model.decode(x) for x in ids.to_pylist()], pa.string())
        return pc.if_else(pc.starts_with(text, " "), pc.utf8_slice_codeunits(text, 1), text)


def _runs(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of rows whose sizes sum to ``most`` or less, or of a single row."""
    total = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))])
    lo = 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + most, side="right")) - 1)
        yield lo, hi - lo
        lo = hi


def _slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """Consecutive parts of a column, each of about ``most`` bytes or a single text."""
    return (texts.slice(lo, n) for lo, n in _runs(pc.binary_length(texts), most))


def encode(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, ids) of every document, without begin and end ids. A null or empty text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(model)
        for batch in batches:
            for part in _parts(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), codec.encode(part.column(1))], ["doc_id", "ids"])

    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text`` as a third column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(model)
        for batch in batches:
            lists = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            for lo, n in _runs(pc.list_value_length(lists), IDS):
                part = pa.concat_arrays([lists.slice(lo, n)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, n), part, codec.decode(part)], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def _parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded text, so that what is made of each stays small."""
    lo = 0
    for part in _slices(batch.column(column).fill_null(""), BATCH_BYTES):
        yield batch.slice(lo, len(part))
        lo += len(part)
