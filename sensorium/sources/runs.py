"""Tables of many loads under one folder, with one commit record for each whole load.

A load writes its part of every table into folders of its own and the commit record last.
Readers see only the parts of committed loads, all tables at the same state. What an
interrupted load left behind is never read, and no file is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RunStore:
    """Reads committed loads under ``root`` and writes one new load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"
        self.commits = self._folder("commits")

    def _folder(self, table: str) -> DataFrame | None:
        """All parts of a table, committed or not; None if there is none yet."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        return self.spark.read.parquet(str(path)) if path.getFileSystem(conf).exists(path) else None

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame | None:
        """The committed rows of a table with their ``run``; without any, no rows ``like`` a given frame."""
        rows = None if self.commits is None else self._folder(table)
        if rows is None:
            return None if like is None else like.where("false").withColumn("run", F.lit(""))
        return rows.join(self.commits.select("run"), "run", "left_semi")

    def newest(self, table: str) -> DataFrame | None:
        """The rows that the last committed load wrote to a table that each load writes whole."""
        if self.commits is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/run={self.last()}")

    def last(self) -> str | None:
        return None if self.commits is None else self.commits.agg(F.max("run")).first()[0]

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this load's part of a table and return it as stored."""
        path = f"{self.root}/{table}/run={self.run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> str:
        """Make everything this load wrote visible at once."""
        self.spark.range(1).select(F.current_timestamp().alias("committed_at")).coalesce(1).write.parquet(
            f"{self.root}/commits/run={self.run}")
        return self.run
