"""Properties: the two forms of latest-per-key agree, and neither depends on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import optional_column
from shoplake.operators.latest import best_row, latest_per_key

BATCHES = ["20260101000000", "20260102000000", "20260103000000"]
ROW = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.sampled_from(BATCHES),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"])),
    st.one_of(st.none(), st.integers(-2, 2)),
    st.one_of(st.none(), st.lists(st.sampled_from(["x", "y"]), max_size=2)),
)
SCHEMA = "k int, batch_id string, s string, n int, t array<string>"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_forms_agree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect())
    b = sorted(tuple(r) for r in best_row(df.repartition(3), ["k"]).collect())
    c = sorted(tuple(r) for r in latest_per_key(df.repartition(4, "s"), ["k"]).collect())
    assert a == b == c
    for r in a:
        assert r[1] == max(x[1] for x in rows if x[0] == r[0])


def test_optional_column(spark):
    df = spark.createDataFrame([("7",)], "a string")
    out = df.select(optional_column(df, "a", dtype="int"), optional_column(df, "missing", "m", "double"))
    assert out.columns == ["a", "m"]
    assert tuple(out.first()) == (7, None)
    assert out.schema["m"].dataType.simpleString() == "double"
    assert df.select(optional_column(df, "a", dtype="int").alias("x")).where(F.col("x") == 7).count() == 1
