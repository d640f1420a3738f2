"""Stored steps: same rows, and no shuffle files left behind."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoplake.session import scratch_dir, store

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {str(f) for folder in folders for f in Path(folder).rglob("shuffle_*")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING, None)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    stored = store(counts, scratch_dir(spark, "test"))
    assert not shuffle_files(spark) - before
    assert sorted(stored.collect()) == sorted(counts.collect())
    assert spark.conf.get(SETTING, None) == setting


def test_a_failed_write_restores_the_setting(spark):
    path, setting = scratch_dir(spark, "test"), spark.conf.get(SETTING, None)
    store(spark.range(1), path)
    with pytest.raises(Exception, match="(?i)exists"):
        store(spark.range(1), path)
    assert spark.conf.get(SETTING, None) == setting
