"""Writers: partitioned appends, numbered snapshots and CSV exports.

Parquet has no transactional upsert, so dimensions and the registry are
written as new snapshot folders (a job never overwrites its own input) and
readings are appended in date partitions. Paths always come from the caller.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_path(root: str) -> str:
    """A fresh snapshot folder under ``root``; names sort by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot under ``root`` and return its path."""
    path = snapshot_path(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest snapshot folder under ``root``, or None when there is none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("snapshot="))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def append_readings(df: DataFrame, path: str) -> None:
    """Append readings to the readings table, partitioned by UTC date.

    Rows are clustered by date first so each task writes few files; a date with very many
    readings is split over several tasks.
    """
    out = df.withColumn("date", F.to_date(F.col("measurement_timestamp")))
    (out.hint("rebalance", "date").sortWithinPartitions("sensor_id", "measurement_timestamp")
        .write.mode("append").partitionBy("date").parquet(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") -> None:
    """CSV with a header row; times as UTC ISO text with milliseconds and ``Z``."""
    w = (df.write.mode("errorifexists").option("header", True)
         .option("timestampFormat", timestamp_format))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
