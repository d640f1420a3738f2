"""Vectors as whole numbers, so that sums and products over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Doubles hold every whole number up to this one.
EXACT = 1 << 53


def usable(vector: str) -> Column:
    """Whether the array is there and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & whole, F.lit(False))


def scaled(lists: pa.ListArray | pa.ChunkedArray, factor: int) -> np.ndarray:
    """floor(factor * x) of all components, one row a vector; shorter vectors end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * factor)
    width = int(size.max(initial=0))
    if len(flat) == len(size) * width:
        return flat.reshape(len(size), width)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def largest(values: np.ndarray) -> int:
    """The largest absolute value, 0 if there is none."""
    return int(np.abs(values).max(initial=0))


def big(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers, which have no largest value."""
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)
