"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 1)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-6, max_report: int = 5):
    """Equal as multisets; floats may differ by ``tol``, far less than a cent."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs DuckDB {len(right)}"
    bad = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"


def compare_job(spark_df, duck_con, sql: str, tol: float = 1e-6):
    rows = spark_df.collect()
    ref = duck_con.execute(sql).fetchall()
    ref_cols = [d[0] for d in duck_con.description]
    assert spark_df.columns == ref_cols, f"columns differ: {spark_df.columns} vs {ref_cols}"
    assert_same_rows(rows, ref, tol)
    return rows
