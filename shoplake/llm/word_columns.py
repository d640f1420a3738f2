"""Column expressions over the words of a text, inside one row and without Python.

Lambdas over arrays are evaluated per element, so an array that a lambda looks
into must be a column of its own, made by an earlier ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = " \t\n\v\f\r"


def words(text: Column | str) -> Column:
    """The words of a text, runs of characters other than space and tab to carriage return; null has none."""
    trimmed = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def hashes(strings: Column | str) -> Column:
    """A 64-bit hash of each string."""
    return F.transform(strings, lambda w: F.xxhash64(w))


def runs(column: str, length: int) -> Column:
    """A hash of every ``length`` consecutive entries of the array column; none if there are fewer."""
    h = F.col(column)
    heads = F.slice(h, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(0)))
    return F.transform(heads, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, length)]))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, behind a generator that filters are not moved through.

    Moved below, a filter would repeat the long expressions that its columns
    stand for, inside each other's lambdas.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
