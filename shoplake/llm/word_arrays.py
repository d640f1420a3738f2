"""Words of Arrow text columns as NumPy arrays: positions and 64-bit hashes.

A word is a run of bytes other than space and the five ASCII controls from tab
to carriage return. None of these bytes occurs inside a multi-byte UTF-8
character, so words can be found on the encoded bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP_BYTES = b" \t\n\v\f\r"
#: Bytes of text turned into arrays at once; a longer document is one block of its own.
BLOCK_BYTES = 4 << 20

_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[list(GAP_BYTES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of consecutive documents.

    ``data`` holds the documents' bytes end to end; ``start`` and ``end`` are
    each word's offsets in it; ``first[d]`` is the index of document d's first
    word and ``bounds[d]`` the offset of its text, both with the total as last
    entry.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        lanes = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        left = self.end - self.start
        out = mix(left.astype(np.uint64) + _STEP)
        at, todo = self.start, None
        while len(at):
            lane = lanes[at] & _KEEP[np.minimum(left, 8)]
            if todo is None:
                out = mix((out ^ lane) * _M2 + _STEP)
            else:
                out[todo] = mix((out[todo] ^ lane) * _M2 + _STEP)
            more = np.flatnonzero(left > 8)
            todo = more if todo is None else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return out

    def doc_of_word(self) -> np.ndarray:
        """The index of the document that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's bytes end to end, and where each text begins, with the end as last entry; null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    source = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return source[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Yield (index of the block's first document, its words); a null text has no words.

    ``lower`` folds A-Z to a-z first.
    """
    source, offsets = flat(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, side="right")) - 1)
        data = source[offsets[lo] : offsets[hi]]
        yield lo, split(_LOWER[data] if lower else data, offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def split(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of documents whose bytes lie end to end in ``data`` at ``bounds``."""
    filled = ~_IS_GAP[data]
    begins, ends = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges] = filled[edges]
    ends[edges - 1] = filled[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, bounds), bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries; the caller leaves out runs that cross documents."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= _M1
        out += hashes[i : i + n]
    return mix(out)


class Spans:
    """Hashes of any run of words, in one step each, from sums of the words' hashes times a power by place."""

    _TIMES = 0x2545F4914F6CDD1D

    def __init__(self, hashes: np.ndarray):
        n = len(hashes) + 1
        power = np.full(n, self._TIMES, np.uint64)
        power[0] = 1
        back = np.full(n + 1, pow(self._TIMES, -1, 1 << 64), np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(power)[:-1])])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from ``start`` to before ``end``."""
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """As ``hash``, with one word of the run left out."""
        rest = (self.sums[end] - self.sums[left_out + 1]) * self.back[start + 1]
        return mix(self.raw(start, left_out) + rest + (end - start - 1).astype(np.uint64))

    def without_two(self, start: np.ndarray, end: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """As ``hash``, with two words of the run left out, of which ``one`` comes first."""
        between = (self.sums[other] - self.sums[one + 1]) * self.back[start + 1]
        rest = (self.sums[end] - self.sums[other + 1]) * self.back[start + 2]
        return mix(self.raw(start, one) + between + rest + (end - start - 2).astype(np.uint64))
