"""Continuous hourly rollup of readings arriving as a stream.

The stream itself keeps no state. Every micro-batch appends its valid readings to a log, split by
date, and then recomputes only the sensor hours it touched, from all readings the log has for
them. So a repeated reading counts once, with its lowest value, however far apart its copies
arrive, and a late reading still reaches its hour. The recomputed hours are appended with the
number of the batch; the current rollup is the newest row of every hour. A batch that is
replayed after a failure logs the same readings and gives the same hours again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timeutil import hour_floor
from sensorium.operators.readings import TS, is_finite

HOUR = ["sensor_id", "bucket"]


def touched_hours(log: DataFrame, batch_id: int) -> DataFrame:
    """The sensor hours that a batch has readings in, from all readings that the log has for them.

    The date stays among the keys, so an hour's readings are shuffled once for all steps.
    """
    hour = ["date", *HOUR]
    log = log.withColumn("bucket", hour_floor(F.col(TS)))
    touched = log.where(F.col("batch_id") == batch_id).select(*hour).distinct()
    known = log.join(touched, hour, "left_semi").groupBy(*hour, TS).agg(F.min("value").alias("value"))
    return (known.groupBy(*hour).agg(F.avg("value").alias("average_value"), F.count(F.lit(1)).alias("reading_count"))
            .drop("date"))


def batch_writer(path: str):
    """A ``foreachBatch`` function that logs a batch under ``path`` and refreshes its hours."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        (batch.where(is_finite(F.col("value"))).groupBy("sensor_id", TS).agg(F.min("value").alias("value"))
         .withColumn("date", F.to_date(TS)).hint("rebalance", "date").select("*", number)
         .write.mode("append").partitionBy("date").parquet(f"{path}/readings"))
        hours = touched_hours(spark.read.parquet(f"{path}/readings"), batch_id)
        hours.select("*", number).write.mode("append").parquet(f"{path}/hours")
    return write


def current_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The hourly rollup as of the last finished batch: the newest row of every hour."""
    newest = (spark.read.parquet(f"{path}/hours").groupBy("bucket", "sensor_id")
              .agg(F.max_by(F.struct("average_value", "reading_count"), F.col("batch_id")).alias("r")))
    return newest.select("bucket", "sensor_id", "r.average_value", "r.reading_count")


def start(spark: SparkSession, source: DataFrame, path: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None):
    """Start the streaming rollup; ``availableNow`` drains what has landed and stops."""
    w = source.writeStream.foreachBatch(batch_writer(path)).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
