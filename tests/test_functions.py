"""Boundary tests of the column functions, including null handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions import (
    age_group,
    blank_to_default,
    category_label,
    discount_band,
    discount_pct,
    full_name,
    inventory_risk,
    net_unit_price,
    parse_iso_instant,
    parse_ymd_date,
    review_id,
    sentiment_label,
    title_case,
    utc_timestamp_text,
)
from shoplake.functions.batch import is_valid_batch_id
from shoplake.functions.keys import row_fingerprint
from shoplake.functions.money import round2, safe_ratio
from shoplake.operators.refine import cart_candidates


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_inventory_bands(spark):
    assert one_col(spark, [10, 11, 50, 51, -3, None], "int", inventory_risk) == [
        "LOW_STOCK", "WATCH", "WATCH", "HEALTHY", "LOW_STOCK", "HEALTHY"
    ]


def test_age_bands(spark):
    assert one_col(spark, [14, 24, 25, 34, 35, 44, 45, 54, 55, None], "int", age_group) == [
        "18-24", "18-24", "25-34", "25-34", "35-44", "35-44", "45-54", "45-54", "55+", "55+"
    ]


def test_sentiment(spark):
    assert one_col(spark, [5, 4, 3, 2, 1, None], "int", sentiment_label) == [
        "POSITIVE", "POSITIVE", "NEUTRAL", "NEGATIVE", "NEGATIVE", "NEGATIVE"
    ]


def test_discount_band(spark):
    assert one_col(spark, [0.0, 0.5, 10.0, 10.01, 20.0, 25.0, -1.0, None], "double", discount_band) == [
        "none", "0-10", "0-10", "10-20", "10-20", "20+", "negative", "unknown"
    ]


def test_text_rules(spark):
    assert one_col(spark, [" über stapler ", "O'NEIL mary-jane", None], "string", title_case) == [
        " Über Stapler ", "O'neil Mary-jane", None
    ]
    assert one_col(spark, [None, "", " ", "Acme  "], "string", blank_to_default) == ["other", "other", "other", "Acme  "]
    df = spark.createDataFrame([("ann ", "LEE"), ("bo", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann  Lee", "Bo", ""]
    df = spark.createDataFrame([(None, "home-decoration"), ("Beauty Care", "beauty"), (None, None)], "n string, s string")
    assert [r[0] for r in df.select(category_label("n", "s")).collect()] == ["Home Decoration", "Beauty Care", None]


def test_dates(spark):
    assert one_col(spark, ["1990-1-5", "1990-01-05", "31/12/1990", "", "2001-2-30", None], "string", parse_ymd_date) == [
        dt.date(1990, 1, 5), dt.date(1990, 1, 5), None, None, None, None
    ]
    ts = one_col(spark, ["2024-05-23T08:56:21.618Z", "14/02/2026", "2026-02-30T25:61:00Z", "2024-05-23T08:56:21"], "string",
                 lambda c: utc_timestamp_text(parse_iso_instant(c)))
    assert ts == ["2024-05-23 08:56:21.618", None, None, None]


def test_money(spark):
    df = spark.createDataFrame([(19.99, 7.5), (10.0, 10.0), (None, 5.0)], "p double, d double")
    assert [r[0] for r in df.select(net_unit_price("p", "d")).collect()] == [18.49, 9.0, None]
    df = spark.createDataFrame([(65.0, 59.0), (0.0, 0.0), (None, 1.0)], "g double, n double")
    assert [r[0] for r in df.select(discount_pct("g", "n")).collect()] == [9.23, 0.0, 0.0]


def test_review_id_is_utc_and_stable(spark):
    # Known id of product 1, reviewer a@example.com, reviewed 2024-05-23T08:56:21.618Z.
    expected = "40264033dc7705b75a6eb2812bff47204b0e75a5a10cf273c39582fd3f3d2b5a"
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(1, "a@example.com", "2024-05-23T08:56:21.618Z")], "p int, e string, d string")
            assert df.select(review_id("p", "e", parse_iso_instant("d"))).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_batch_ids(spark):
    assert one_col(spark, ["20260302021500", "2026-03-06", " 20260302021500", "2026030202150", None], "string",
                   is_valid_batch_id) == [True, False, False, False, False]


def test_row_fingerprint_sees_moved_values_and_microseconds(spark):
    ts = dt.datetime(2026, 1, 1, 0, 0, 0, 417)
    rows = [
        ("x", None, ts, [("a", None)]),
        (None, "x", ts, [("a", None)]),
        ("x", None, ts.replace(microsecond=418), [("a", None)]),
        ("x", None, ts, [(None, "a")]),
        ("x", None, ts, [("a", None)]),
    ]
    df = spark.createDataFrame(rows, "a string, b string, t timestamp, l array<struct<p:string,q:string>>")
    fps = [tuple(r) for r in df.select(*row_fingerprint(*df.columns)).collect()]
    assert len(set(fps[:4])) == 4
    assert fps[0] == fps[4]


def test_strict_casts_fail_lenient_ones_drop(spark):

    # Made-up cart rows: the second id does not fit a 32-bit integer.
    rows = [(1, 5, 10.0, 9.0, 1, 1, "20260101000000"), (2**40, 5, 10.0, 9.0, 1, 1, "20260101000000")]
    carts = spark.createDataFrame(
        rows, "id bigint, userId bigint, total double, discountedTotal double, totalProducts bigint, totalQuantity bigint, batch_id string"
    )
    assert [r.cart_id for r in cart_candidates(carts).collect()] == [1]
    with pytest.raises(Exception, match="does not fit an integer"):
        cart_candidates(carts, strict=True).collect()


def test_cluster_settings_scale_with_input():
    from shoplake.session import cluster_settings

    small = cluster_settings(1 << 30, executor_cores=8)
    large = cluster_settings(100 << 40, executor_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_bucket_count_follows_input_volume():
    from shoplake.session import bucket_count

    assert bucket_count(3 << 20) == 2
    assert bucket_count(10 << 30) == 40


def test_ratio_keeps_its_places(spark):
    # 1.0049995 % would be 1.005 % after six places, and then a cent more.
    row = spark.range(1).select(round2(safe_ratio(F.lit(10049995), F.lit(10**9)) * 100)).first()
    assert row[0] == 1.0
    third = spark.range(1).select(safe_ratio(F.lit(1), F.lit(3)).alias("r")).first().r
    assert str(third).startswith("0.3333333333333")


def test_batch_id_and_titles_with_other_white_space(spark):
    rows = spark.createDataFrame([("20260302020000\n", "ann\tlee\nO'NEIL  x")], "b string, n string")
    assert tuple(rows.select(is_valid_batch_id("b"), title_case("n")).first()) == (False, "Ann\tLee\nO'neil  X")
