"""The incremental pipeline: stops and resumes, replays, the scheduled run, publishing."""

import datetime as dt
import threading

import pytest
from shoplake.plans.lake import Lake
from shoplake.plans.pipeline import Pipeline, copied, expected_tables, run_when_ready, table_report


def report(df):
    return {r.table_name: (r.rows, r.differing_rows) for r in df.collect()}


def test_older_batch_never_overwrites(spark, sf0001):
    lake = Lake.scratch(spark, "test-order")
    p = Pipeline(spark, sf0001, lake)
    order = sorted(p.batches_in_landing_order())
    p.run_batch(order[-1])
    newest = {r.product_id: r.batch_id for r in p.silver("products").collect()}
    p.run_batch(order[0])
    after = {r.product_id: r.batch_id for r in p.silver("products").collect()}
    assert all(after[k] == v for k, v in newest.items())
    assert lake.bronze("products", p.feeds.raw("products").schema).select("batch_id").distinct().count() == 2


def test_failed_run_leaves_batch_open(spark, sf0001):
    lake = Lake.scratch(spark, "test-stop")
    p = Pipeline(spark, sf0001, lake)
    batch = p.batches_in_landing_order()[0]
    try:
        p.run_batch(batch, stop_after="silver")
    except Exception:
        pass
    assert p.open_batch() == batch
    p.run_batch(batch)
    assert p.open_batch() is None


def test_dimensions_do_not_wait_for_cart_lines(spark, sf0001, monkeypatch):
    p = Pipeline(spark, sf0001, Lake.scratch(spark, "test-overlap"))
    lines, carts = p.silver_tables["cart_items"], p.gold_tables["dim_carts"]
    refine, build, built, in_time = lines.upsert, carts.upsert, threading.Event(), []

    def build_carts(*args):
        stored = build(*args)
        built.set()
        return stored

    def refine_lines(*args):
        in_time.append(built.wait(60))
        return refine(*args)

    monkeypatch.setattr(carts, "upsert", build_carts)
    monkeypatch.setattr(lines, "upsert", refine_lines)
    p.run_batch(p.batches_in_landing_order()[0])
    assert in_time == [True]
    assert p.gold("fact_sales").count() == p.silver("cart_items").count() > 0


def test_steps_after_a_failed_one_are_not_run():
    ran = []

    def fail():
        raise ValueError("no such table")

    with pytest.raises(ValueError, match="no such table"):
        run_when_ready({"a": ((), fail), "b": (["a"], lambda: ran.append("b")), "c": ((), lambda: ran.append("c"))})
    assert ran == ["c"]


def test_report_flags_a_difference(spark, sf0001):
    exp = expected_tables(spark, sf0001)
    tampered = dict(exp)
    tampered["dim_carts"] = exp["dim_carts"].limit(0)
    got = report(table_report(spark, tampered, exp))
    assert got["dim_carts"][1] == exp["dim_carts"].count()


def test_comparing_computes_each_side_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(row):
        computed.add(1)
        return row

    side = lambda ids: spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in ids], 2).map(seen), "k int")
    got = report(table_report(spark, {"t": side([1, 1, 2])}, {"t": side([1, 2, 3, None])}))
    assert got == {"t": (3, 3)} and computed.value == 7


def test_copies_are_computed_once_and_stay(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(row):
        computed.add(1)
        return row

    table = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (2,)], 2).map(seen), "k int")
    copy = copied(spark, {"t": table})["t"]
    assert sorted(r.k for r in copy.collect()) == [1, 2] and copy.count() == 2 and computed.value == 2
