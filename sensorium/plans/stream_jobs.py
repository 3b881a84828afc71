"""Streaming jobs: the reading load and the hourly rollup as restartable streams.

Each job reads its table as a file stream, drains it with an ``availableNow``
trigger into sinks under a fresh folder of the checkpoint location, and
returns the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.plans.common import tables
from sensorium.session import scratch_dir
from sensorium.sources.tables import SCHEMAS, table_path
from sensorium.streaming import hourly_rollup, reading_load


def stream_source(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a stored table with its declared schema, files in arrival order.

    A table stored as a folder of files (a landing folder) is streamed as is;
    a table stored as a single file is streamed from its folder with a file
    name filter.
    """
    path = table_path(base, name)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hp).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())


def stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rollup maintained from the readings read as a stream, late readings included."""
    tables(spark, base)
    run = scratch_dir(spark, "stream-rollup")
    src = stream_source(spark, base, "measurements")
    q = hourly_rollup.start(spark, src, f"{run}/rollup", f"{run}/checkpoint")
    q.awaitTermination()
    return hourly_rollup.current_rollup(spark, f"{run}/rollup")


def reading_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """The readings a streaming load of the landed responses appends."""
    t = tables(spark, base)
    run = scratch_dir(spark, "stream-load")
    src = stream_source(spark, base, "reading_payloads")
    q = reading_load.start(src, t.measurements, f"{run}/measurements", f"{run}/quarantine",
                           f"{run}/checkpoint")
    q.awaitTermination()
    return reading_load.appended_readings(spark, f"{run}/measurements").select(
        "id", "sensor_id", "value", "measurement_timestamp")
