"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a
reference text of each language. The fewer phrases a reference needs, the
closer its language is. The longest matches come from a suffix automaton of
the reference, kept as a table from state and letter to state, so that many
passages advance by one letter in a single array operation. The table has a
column for each of the commonest letters; the others, thousands in some
scripts, are looked up in a sorted list of the transitions that exist.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Letters of a language's reference text at most.
REFERENCE_LETTERS = 24_000
#: Labelled documents of a language read for its reference at most, and the characters taken from each.
SAMPLE_ROWS = 60
SAMPLE_CHARS = 4_000
#: Letters with a column of their own in the tables.
COLUMNS = 60
#: Passages of a document are parsed side by side.
PASSAGE = 256
BATCH_CHARS = 2 << 20
_PAD, _GAP, _UNSEEN = 0, 1, 2


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, str]:
    """A reference text for each language, from a bounded sample of the labelled rows.

    For each language the rows are taken in order of their id's hash, whole
    texts of up to ``SAMPLE_CHARS`` characters before longer ones, of which the
    beginning is used. Rows without text or label teach nothing.
    """
    rows = labelled.select(labelled[key].alias("doc_id"), labelled[text].alias("text"), labelled[lang].alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    length = F.char_length("text")
    narrow = rows.select("lang", "doc_id", (~length.between(200, SAMPLE_CHARS)).alias("unfit"), F.xxhash64("doc_id").alias("draw"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("unfit", "draw", "doc_id"))
    chosen = narrow.withColumn("n", first).where(F.col("n") <= SAMPLE_ROWS).select("lang", "doc_id", "n")
    texts = rows.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "n", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    parts = defaultdict(list)
    for r in sorted(texts.distinct().collect()):
        parts[r.lang].append(r.text)
    return {k: "\n".join(v) for k, v in sorted(parts.items())}


class Parser:
    """Counts the phrases that texts need under each language's reference."""

    def __init__(self, references: dict[str, str]):
        self.languages = list(references)
        counted = Counter(c for t in references.values() for c in t.lower() if c.isalpha())
        self.alphabet = {c: i for i, (c, _) in enumerate(counted.most_common(), _UNSEEN + 1)}
        self.width = _UNSEEN + 1 + min(COLUMNS, len(self.alphabet))
        self.classes_count = _UNSEEN + 1 + len(self.alphabet)
        self.classes = self._classes()
        self.tables, self.bits = [], []
        for t in references.values():
            letters, _ = self.letters([t])
            letters = letters[:REFERENCE_LETTERS]
            self.tables.append(self._automaton(letters.tolist()))
            self.bits.append(np.log2(len(letters) + 1))

    def _classes(self) -> np.ndarray:
        out = np.full(0x110000, _GAP, np.int32)
        for code in range(0x110000):
            if unicodedata.category(chr(code))[0] == "L":
                out[code] = self.alphabet.get(chr(code).lower(), _UNSEEN)
        return out

    def letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter classes of the texts end to end, every run of other characters as one gap, and where each text begins."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        got = self.classes[codes]
        keep = got != _GAP
        keep[1:] |= got[:-1] != _GAP
        return got[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]

    def _automaton(self, letters: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Transitions of the suffix automaton.

        Entry state * width + letter of the table is the next state, 0 if there
        is none. For letters without a column, state * classes_count + letter is
        in the sorted keys, and the next state at the same place in the last array.
        """
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in letters:
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in following[p]:
                following[p][c] = new
                p = link[p]
            if p >= 0:
                q = following[p][c]
                if length[q] > length[p] + 1:
                    copy = len(following)
                    following.append(dict(following[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and following[p].get(c) == q:
                        following[p][c] = copy
                        p = link[p]
                    link[q] = q = copy
                link[new] = q
            last = new
        table = np.zeros((len(following), self.width), np.int32)
        for state, row in enumerate(following):
            common = [c for c in row if c < self.width]
            table[state, common] = [row[c] for c in common]
        table[:, _PAD] = np.arange(len(following))
        table[:, _UNSEEN] = 0
        others = sorted((state * self.classes_count + c, after) for state, row in enumerate(following) for c, after in row.items() if c >= self.width)
        keys, after = np.array([*others, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()
        return table.ravel(), keys, after

    def _next(self, automaton: tuple[np.ndarray, np.ndarray, np.ndarray], state: np.ndarray, letter: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The state after each letter; ``others`` are the places of letters without a column."""
        table, keys, after = automaton
        if not len(others):
            return table[state * self.width + letter]
        out = table[state * self.width + np.where(letter < self.width, letter, _UNSEEN)]
        wanted = state[others] * self.classes_count + letter[others]
        at = np.searchsorted(keys, wanted)
        out[others] = np.where(keys[at] == wanted, after[at], 0)
        return out

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(bits per letter by language and text, whether a text has a letter)."""
        letters, first = self.letters(texts)
        sizes = np.diff(first)
        rows = -(-sizes // PASSAGE)
        doc = np.repeat(np.arange(len(texts)), rows)
        ordinal = np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)
        start = first[doc] + ordinal * PASSAGE
        stop = np.minimum(start + PASSAGE, first[doc + 1]) if len(doc) else start
        cost = np.zeros((len(self.languages), len(texts)))
        padded = np.append(letters, np.zeros(PASSAGE, np.int32))
        steps = [np.where(start + i < stop, padded[start + i], _PAD).astype(np.int64) for i in range(int((stop - start).max(initial=0)))]
        others = [np.flatnonzero(c >= self.width) for c in steps]
        root = np.zeros(len(doc), np.int64)
        for k, automaton in enumerate(self.tables):
            state = root
            count = np.zeros(len(doc), np.int64)
            for c, some in zip(steps, others):
                ahead = self._next(automaton, state, c, some)
                ended = (ahead == 0) & (c != _PAD)
                fresh = self._next(automaton, root, c, some)
                count += ended
                count += ended & (fresh == 0) & (state != 0)  # a letter the reference lacks is a phrase too
                state = np.where(ended, fresh, ahead)
            cost[k] = np.bincount(doc, count + 1, len(texts)) * self.bits[k] / np.maximum(sizes, 1)
        has_letter = np.bincount(np.repeat(np.arange(len(texts)), sizes), letters != _GAP, len(texts)) > 0
        return cost, has_letter

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how far it leads the next best, 0 to 1."""
        cost, has_letter = self.phrases([t or "" for t in texts])
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        lead = 1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(self.languages) > 1 else np.ones(len(texts))
        return [self.languages[b] if h else UNKNOWN for b, h in zip(best, has_letter)], np.where(has_letter, np.clip(lead, 0, 1), 0.0)


@functools.lru_cache(maxsize=2)
def _parser(references: tuple[tuple[str, str], ...]) -> Parser:
    """One parser for all tasks that a Python worker runs."""
    return Parser(dict(references))


def identify(docs: DataFrame, references: dict[str, str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, lang_pred, score) of every document from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. Ties go to the first language by name.
    """
    known = tuple(references.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(known)
        for batch in batches:
            texts, lo, size = batch.column(1).to_pylist(), 0, 0
            for hi in range(1, len(texts) + 1):
                size += len(texts[hi - 1] or "")
                if size >= BATCH_CHARS or hi == len(texts):
                    lang, score = parser.predict(texts[lo:hi])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])
                    lo, size = hi, 0

    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
