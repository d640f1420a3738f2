"""Guarded and plain upserts, what they rewrite, and positions in a total order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ordering import with_position
from shoplake.plans.keyed import DuplicateKeyError, KeyedTable
from shoplake.plans.lake import Lake

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 1, 2)
SCHEMA = "k int, ts timestamp, v string, batch_id string"


def table(spark, keys=("k", "ts"), **options) -> KeyedTable:
    return KeyedTable(Lake.scratch(spark, "test-upsert", buckets=8), "silver", "t", keys, **options)


def rows(t: KeyedTable) -> dict:
    return {r.k: (r.v, r.batch_id, r.created_timestamp, r.updated_timestamp) for r in t.read().collect()}


def changed(t: KeyedTable, batch: str) -> dict:
    return {r.k: r.inserted for r in t.changes(batch).collect()}


def test_guard_keeps_newer_batch(spark):
    t = table(spark, guarded=True, nullable=True)
    assert t.read() is None
    t.upsert(spark.createDataFrame([(1, None, "a", "20260102000000"), (2, None, "b", "20260101000000")], SCHEMA), T1, "20260102000000")
    older = spark.createDataFrame([(1, None, "stale", "20260101000000"), (3, None, "new", "20260101000000")], SCHEMA)
    t.upsert(older, T2, "20260101000000")
    got = rows(t)
    assert got[1][0] == "a" and got[2][0] == "b" and got[3] == ("new", "20260101000000", T2, T2)
    assert changed(t, "20260102000000") == {1: True, 2: True} and changed(t, "20260101000000") == {3: True}


def test_replay_changes_nothing_and_null_keys_match(spark):
    t = table(spark, guarded=True, nullable=True)
    first = spark.createDataFrame([(1, None, "a", "20260101000000")], SCHEMA)
    t.upsert(first, T1, "20260101000000")
    before = rows(t)
    t.upsert(first, T2, "20260101000000")
    assert rows(t) == before
    # A newer batch with the same values moves the guard, which is no alteration of the row.
    t.upsert(first.withColumn("batch_id", F.lit("20260102000000")), T2, "20260102000000")
    assert rows(t)[1][1] == "20260102000000" and changed(t, "20260102000000") == {}
    t.upsert(first.withColumn("v", F.lit("b")).withColumn("batch_id", F.lit("20260103000000")), T2, "20260103000000")
    assert rows(t)[1] == ("b", "20260103000000", T1, T2) and changed(t, "20260103000000") == {1: False}


def test_plain_upsert_last_write_wins(spark):
    t = table(spark, ["k"])
    t.upsert(spark.createDataFrame([(1, None, "a", "20260102000000")], SCHEMA), T1, "1")
    t.upsert(spark.createDataFrame([(1, None, "b", "20260101000000")], SCHEMA), T2, "2")
    assert rows(t)[1][0] == "b"


def test_only_parts_with_changes_are_rewritten(spark):
    t = table(spark, ["k"])
    many = spark.range(400).selectExpr("cast(id as int) as k", "cast(null as timestamp) as ts", "'a' as v", "'1' as batch_id")
    t.upsert(many, T1, "1")
    files = lambda: set(spark.read.parquet(t.path).select("_metadata.file_path").distinct().toPandas().file_path)
    before = files()
    t.upsert(many.withColumn("v", F.when(F.col("k") == 7, "b").otherwise(F.col("v"))), T2, "2")
    assert t.read().count() == 400 and t.read().where("v = 'b'").count() == 1
    assert len(before) >= 8 and len(before - files()) == 1


def test_a_table_may_start_empty(spark):
    t = table(spark, ["k"])
    t.upsert(spark.createDataFrame([], SCHEMA), T1, "1")
    assert t.read().count() == 0 and changed(t, "1") == {}
    t.upsert(spark.createDataFrame([(1, None, "a", "1")], SCHEMA), T2, "2")
    assert t.read().count() == 1


def test_positions_are_dense_and_ordered(spark):
    data = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(data, "g int, i int").repartition(5)
    out = with_position(df, [F.col("g").desc(), F.col("i").asc()]).collect()
    got = sorted((r.position, r.g, r.i) for r in out)
    want = sorted(data, key=lambda t: (-t[0], t[1]))
    assert [p for p, _, _ in got] == list(range(1, 501))
    assert [(g, i) for _, g, i in got] == want


def test_repeated_keys_are_refused(spark):
    t = table(spark, nullable=True)
    dup = spark.createDataFrame([(1, None, "a", "20260101000000"), (1, None, "b", "20260101000000")], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        t.upsert(dup, T1, "1")
    assert t.read().count() == 0
    t.upsert(dup.limit(1), T1, "2")


def test_positions_on_empty_input(spark):
    df = spark.createDataFrame([], "g int, i int")
    out = with_position(df, [F.col("g").asc()])
    assert out.count() == 0 and "position" in out.columns


def test_next_batch_from_the_clock(spark):
    from shoplake.operators.ledger import LEDGER_SCHEMA, complete_batches, next_batch, open_batches

    clock = dt.datetime(2026, 3, 10, 2, 0, tzinfo=dt.timezone.utc)
    assert tuple(next_batch(spark, None, clock).first()) == ("20260310020000", True)
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    assert tuple(next_batch(spark, empty, clock).first()) == ("20260310020000", True)
    opened = open_batches(spark, empty, ["20260301000000", "20260302000000"], T1)
    assert tuple(next_batch(spark, opened, clock).first()) == ("20260302000000", False)
    done = complete_batches(opened, ["20260301000000", "20260302000000"], T2)
    assert tuple(next_batch(spark, done, clock).first()) == ("20260310020000", True)
