"""Batch identifiers.

A batch id is the ``yyyyMMddHHmmss`` text of the snapshot time. Only ids made of
exactly 14 ASCII digits are valid; anything else (a hand-typed ``2026-03-06``,
padding, null) is quarantined before it can reach a layer table, because string
comparison of mixed formats would let a stale batch win the batch guard.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_ID_PATTERN = r"\A[0-9]{14}\z"


def is_valid_batch_id(col: Column | str = "batch_id") -> Column:
    """True for exactly 14 ASCII digits; false (never null) otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(BATCH_ID_PATTERN), F.lit(False))


def batch_number(col: Column | str = "batch_id") -> Column:
    """A valid batch id as a bigint, ordering exactly like the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_valid_batch_id(c), c.cast("bigint"))
