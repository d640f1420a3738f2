"""Lake storage: snapshot commits, batch partitions, quarantine of malformed ids."""

import datetime as dt

import pytest

from shoplake.plans.lake import Lake

CLOCK = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "k int, v string, batch_id string"


def test_half_written_snapshot_is_ignored(spark):
    lake = Lake.scratch(spark, "test-snapshots")
    assert lake.read("silver", "t") is None
    lake.commit("silver", "t", spark.createDataFrame([(1, "a", "20260101000000")], SCHEMA))
    # A later snapshot folder without the completion marker, as a stopped write would leave it.
    spark.createDataFrame([(9, "z", "20260101000000")], SCHEMA).write.parquet(f"{lake.path('silver', 't')}/v=00000002")
    marker = f"{lake.path('silver', 't')}/v=00000002/_SUCCESS"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(fs_path, False)
    assert [tuple(r)[:2] for r in lake.read("silver", "t").collect()] == [(1, "a")]
    lake.commit("silver", "t", spark.createDataFrame([(2, "b", "20260101000000")], SCHEMA))
    assert lake.committed_version("silver", "t") == 3
    assert [tuple(r)[:2] for r in lake.read("silver", "t").collect()] == [(2, "b")]


def test_replace_batch_only_touches_its_partition(spark):
    lake = Lake.scratch(spark, "test-bronze")
    rows = spark.createDataFrame(
        [(1, "a", "20260101000000"), (2, "b", "20260102000000"), (3, "c", "20260102000000")], SCHEMA
    )
    lake.land_batches(rows, "t")
    lake.land_batches(rows, "t")
    schema = rows.schema
    assert lake.bronze("t", schema).count() == 3
    lake.replace_batch(rows.limit(0), "t", "20260102000000")
    got = sorted(tuple(r) for r in lake.bronze("t", schema).collect())
    assert got == [(1, "a", "20260101000000")]
    assert dict(lake.bronze("t", schema).dtypes)["batch_id"] == "string"


def test_malformed_batch_id_is_refused(spark):
    lake = Lake.scratch(spark, "test-refuse")
    rows = spark.createDataFrame([(1, "a", "2026-03-06")], SCHEMA)
    with pytest.raises(ValueError):
        lake.replace_batch(rows, "t", "2026-03-06")


def test_ledger_is_created_once_and_never_cleared(spark):
    lake = Lake.scratch(spark, "test-ledger")
    lake.ledger_open(["20260101000000", "bad"], CLOCK)
    lake.ledger_init()
    rows = lake.ledger().collect()
    assert [(r.batch_id, r.status) for r in rows] == [("20260101000000", "in_progress")]
    lake.ledger_complete(["20260101000000", "20991231000000"], CLOCK + dt.timedelta(hours=1))
    rows = lake.ledger().collect()
    assert [(r.batch_id, r.status) for r in rows] == [("20260101000000", "completed")]
    assert rows[0].updated_timestamp > rows[0].created_timestamp


def test_bucketed_snapshots_join_without_a_shuffle(spark):
    from pyspark.sql import functions as F

    lake = Lake.scratch(spark, "test-buckets", buckets=8)
    rows = lambda n, v: spark.range(n).select(F.col("id").cast("int").alias("k"), F.lit(v).alias("v"))
    lake.commit("silver", "t", rows(1000, "a"), bucket_by=["k"])
    joined = lake.read("silver", "t").join(rows(1500, "b").hint("merge"), "k", "full_outer")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    lake.commit("silver", "t", rows(1500, "b"), bucket_by=["k"])
    assert lake.read("silver", "t").where("v = 'b'").count() == 1500
    assert spark.read.parquet(f"{lake.path('silver', 't')}/v=00000002").count() == 1500


def test_bucketed_commit_falls_back_without_a_catalog(spark, monkeypatch):
    from pyspark.errors import AnalysisException
    from pyspark.sql import DataFrameWriter

    lake = Lake.scratch(spark, "test-fallback", buckets=4)

    def failing(error):
        def save(self, name, *args, **kwargs):
            raise error

        return save

    rows = spark.createDataFrame([(1, "a", "20260101000000")], SCHEMA)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", failing(RuntimeError("a task failed")))
    with pytest.raises(RuntimeError, match="a task failed"):
        lake.commit("silver", "t", rows, bucket_by=["k"])
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", failing(AnalysisException("no catalog")))
    lake.commit("silver", "t", rows, bucket_by=["k"])
    assert [tuple(r)[:2] for r in lake.read("silver", "t").collect()] == [(1, "a")]
