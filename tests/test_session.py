"""Scratch folders: a scope removes what was stored inside it and nothing else."""

import os

from sensorium.session import SHUFFLE_CLEANUP, kept, scratch_dir, scratch_scope


def local(path):
    return path.removeprefix("file:")


def test_scope_removes_its_own_folders_only(spark):
    before = scratch_dir(spark, "before")
    spark.range(3).write.parquet(before)
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    with scratch_scope(spark):
        inside = scratch_dir(spark, "inside")
        spark.range(3).write.parquet(inside)
        counts = kept(spark.range(9).selectExpr("id % 3 as k").groupBy("k").count(), "counts")
        assert counts.agg({"count": "sum"}).first()[0] == 9
        assert os.path.isdir(local(inside))
    assert os.path.isdir(local(before)) and not os.path.exists(local(inside))
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
