"""Erasing customers and withdrawing batches, against the same lake built without them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans.erasure import BUILT, LANDED, erase
from shoplake.plans.lake import Lake
from shoplake.plans.pipeline import Pipeline, table_report

CLOCK = dt.datetime(2026, 3, 10, 2, 0, tzinfo=dt.timezone.utc)
FEED_TABLES = ("product_feed", "user_feed", "cart_feed", "category_feed")
BAD = "20260308021433"
BATCHES = ["20260306021845", BAD, "20260307020050"]


def copy_feeds(spark, source, folder, rows):
    for feed in FEED_TABLES:
        rows(spark.read.parquet(f"{source}/{feed}.parquet")).write.parquet(f"{folder}/{feed}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def feeds(spark, sf0001, tmp_path_factory):
    """Three batches, and some rows with a malformed batch id."""
    return copy_feeds(spark, sf0001, tmp_path_factory.mktemp("feeds"), lambda df: df.where(F.col("batch_id").isin(BATCHES) | (F.length("batch_id") != 14)))


def counts(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def differing(spark, actual, expected):
    return {r.table_name: r.differing_rows for r in table_report(spark, actual, expected).collect() if r.differing_rows}


def test_erased_customers_leave_every_layer_and_stay_out(spark, feeds):
    pipeline = Pipeline(spark, feeds, Lake.scratch(spark, "test-erase", 3))
    lake = pipeline.lake
    pipeline.backfill()
    before = {n: [r.asDict() for r in pipeline.tables()[n].drop("created_timestamp", "updated_timestamp").collect()] for n in BUILT}
    gone = {before["silver_carts"][0]["customer_id"], before["silver_customers"][0]["customer_id"], 987654321}
    ids = spark.createDataFrame([(i,) for i in [*gone, *gone, None]], "customer_id bigint")

    want, after = {}, {}
    for name, rows in before.items():
        named = sum(r["customer_id"] in gone for r in rows)
        leave = name.endswith("customers")
        after[name] = [r | {"customer_id": None if r["customer_id"] in gone else r["customer_id"]} for r in rows if not (leave and r["customer_id"] in gone)]
        want[name] = (len(after[name]), named, 0) if leave else (len(rows), 0, named)
    assert counts(erase(lake, ids)) == want
    assert want["silver_carts"][2] and want["silver_customers"][1]

    def check():
        for name in BUILT:
            got = [r.asDict() for r in pipeline.tables()[name].drop("created_timestamp", "updated_timestamp").collect()]
            assert sorted(map(repr, got)) == sorted(map(repr, after[name])), name
        for layer in ("bronze", "quarantine"):
            for table, column in LANDED.items():
                if lake.exists(lake.path(layer, table)):
                    assert spark.read.parquet(lake.path(layer, table)).where(F.col(column).isin(gone)).isEmpty(), (layer, table)
        for layer, table in BUILT.values():
            assert spark.read.parquet(lake.path("changes", f"{layer}_{table}")).where(F.col("customer_id").isin(gone)).isEmpty()

    check()
    pipeline.quarantine_invalid()
    for batch in (max(BATCHES), min(BATCHES)):
        pipeline.run_batch(batch)
    check()
    assert counts(erase(lake, ids)) == {name: (rows, 0, 0) for name, (rows, _, _) in want.items()}
