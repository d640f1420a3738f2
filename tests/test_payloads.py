"""Envelope shapes, typing and audit of landed responses, on hand-made responses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.plans.lake import Lake
from shoplake.plans.payloads import NewFieldsError, land_payloads, read_records

SCHEMA = "response_id bigint, batch_id string, dataset string, request_url string, http_status int, fetched_at timestamp, body string"


def responses(spark, bodies, dataset="users", status=200):
    rows = [(i, "20260101000000", dataset, f"u{i}", status, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


BODIES = ['[{"id":1,"t":"a]},{\\\\"},{"id":2,"l":[{"x":[]},{}]} , 7,{"id":3}, "x,y",null,{"id":4}]', ' {"total":9,"o":{"users":[{"id":9}]},"users" : [{"id":1},{"id":2,"users":[1,2]},{"id":3}],"z":[5,6]}', '{"id":5,"l":[1,2,3,4,5]}', '{"users":[]}', "[]", '[{"id":1},{"id":2},{"id"', "null"]


def landed(lake, table, schema):
    return lake.bronze(table, StructType.fromDDL(schema))


def land(spark, lake, sent, **options):
    return [(o.batch_id, o.records, o.new_fields) for o in land_payloads(spark, lake, sent, "users", **options)]


def test_landing_replays_counts_and_refuses_new_fields(spark):
    lake = Lake.scratch(spark, "payload-test")
    first, second = "20260101000000", "20260102000000"
    rows = [
        (1, first, "users", "u", 200, None, '[{"id":1,"a":1,"at":{"x":1.5}},{"id":2,"n":null}]'),
        (2, first, "users", "u", 429, None, None),
        (3, first, "users", "u", 200, None, "{trunc"),
        (4, "2026", "users", "u", 200, None, '[{"id":9}]'),
    ]
    sent = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):
        assert land(spark, lake, sent) == [(first, 2, [])]
        got = read_records(lake, "users").orderBy("record_id").collect()
        assert [(r.record.id, r.record.a, r.record.at and r.record.at.x, r.record.n, r.batch_id) for r in got] == [(1, 1, 1.5, None, first), (2, None, None, None, first)]
        counts = landed(lake, "users_landings", "rate_limited bigint, unparseable bigint, records bigint").collect()
        assert [(r.rate_limited, r.unparseable, r.records) for r in counts] == [(1, 1, 2)]

    more = spark.createDataFrame([(5, second, "users", "u", 200, None, '[{"id":3,"a":0.5,"n":7,"at":{"x":2,"y":[{"z":true}]}}]')], SCHEMA)
    with pytest.raises(NewFieldsError, match="'at.y', 'at.y\\[\\].z'"):
        land(spark, lake, more)
    assert land(spark, lake, more, on_new_fields="refuse") == [(second, 1, ["at.y", "at.y[].z"])]
    assert read_records(lake, "users").count() == 2
    land(spark, lake, more, on_new_fields="evolve")
    records = read_records(lake, "users").orderBy("record_id").select("record.*").collect()
    assert [(r.a, r.n, r.at and r.at.y) for r in records] == [(1.0, None, None), (None, None, None), (0.5, 7, [(True,)])]
    assert land(spark, lake, more) == [(second, 1, [])]

    # A batch whose responses no longer hold records ends up empty.
    land(spark, lake, more.withColumn("body", F.lit("[]")))
    assert read_records(lake, "users").count() == 2


def test_batches_are_judged_in_the_order_they_were_fetched(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [
        (1, "20260103000000", "users", "u", 200, at(1), '[{"id":1}]'),
        (2, "20260101000000", "users", "u", 200, at(2), '[{"id":1,"b":[]}]'),
        (3, "20260102000000", "users", "u", 200, at(3), '[{"id":1,"b":null}]'),
    ]
    lake = Lake.scratch(spark, "strict-test")
    got = land(spark, lake, spark.createDataFrame(rows, SCHEMA), on_new_fields="refuse")
    assert got == [("20260103000000", 1, []), ("20260101000000", 1, ["b"]), ("20260102000000", 1, ["b"])]
