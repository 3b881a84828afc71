"""Newest-first pages of raw readings per sensor, without sorting a whole sensor in one task.

A per-sensor ``row_number`` over raw readings would put every reading of a
busy sensor into one task. Instead the rank is split in two parts:

* the number of readings in *newer hours* of the same sensor, from a small
  per-``(sensor, hour)`` count table and a window over it (one row per hour),
* the rank *within the hour*, from a window partitioned by ``(sensor, hour)``.

Only hours whose newer-hours count is below the page end are kept before the
second window, so the raw data is sorted only where it can reach the page.

A first pass finds for each sensor a day that its page cannot reach beyond, from the times
alone; the second one reads only newer readings and removes identical stored rows among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import hour_floor
from sensorium.session import kept

TS = "measurement_timestamp"


def recent_enough(measurements: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The readings from each sensor's day on that has at least n different readings from it on.

    They carry a number (``_sensor``) in place of the sensor's id, which keeps later shuffles
    small; the second table returned has the id of every number.

    Different minutes with a reading are counted, in a bitmap per sensor and day that every task
    combines before the shuffle. Copies cannot raise that count, so no page row is lost; sensors
    with fewer readings keep all. The earliest such day bounds the scan.
    """
    minute = F.hour(TS) * 60 + F.minute(TS) + 1
    days = measurements.groupBy("sensor_id", F.to_date(TS).alias("_day")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(minute))).alias("_minutes"))
    newest_first = (Window.partitionBy("sensor_id").orderBy(F.col("_day").desc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = F.when(F.sum("_minutes").over(newest_first) >= n, F.col("_day"))
    firsts = kept(days.select("sensor_id", "_day", enough.alias("_enough")).groupBy("sensor_id").agg(
        F.coalesce(F.max("_enough"), F.min("_day")).cast("timestamp").alias("_first"))
                  .withColumn("_sensor", F.monotonically_increasing_id()), "first-days")
    earliest = firsts.agg(F.min(F.unix_micros("_first"))).first()[0]
    recent = measurements.where(F.col(TS) >= F.timestamp_micros(F.lit(earliest).cast("long")))
    rows = recent.join(firsts, "sensor_id").where(F.col(TS) >= F.col("_first")).drop("_first", "sensor_id")
    return rows, firsts.select("_sensor", "sensor_id")


def newest_per_sensor(measurements: DataFrame, n: int, dedupe: bool = True) -> DataFrame:
    """Rows of each sensor with rank 1..n, newest first (ties: larger id first).

    Returns the reading columns plus ``rank`` (bigint). With ``dedupe`` identical
    stored rows count once.
    """
    r, sensors = recent_enough(measurements.select("id", "sensor_id", "value", TS), n)
    if dedupe:
        # A map-side partial aggregate collapses copies before the shuffle.
        r = r.dropDuplicates(["_sensor", "id", "value", TS])
    r = r.withColumn("_h", hour_floor(F.col(TS)))
    hours = r.groupBy("_sensor", "_h").agg(F.count(F.lit(1)).alias("_c"))
    newer_w = (Window.partitionBy("_sensor").orderBy(F.col("_h").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    hours = (hours.withColumn("_newer", F.coalesce(F.sum("_c").over(newer_w), F.lit(0)))
                  .where(F.col("_newer") < n).select("_sensor", "_h", "_newer"))
    page = r.join(hours, ["_sensor", "_h"])
    in_hour = Window.partitionBy("_sensor", "_h").orderBy(
        F.col(TS).desc(), F.col("id").desc(), F.col("value").desc_nulls_last())
    # The constant bound on the in-hour row number lets Spark trim each hour to
    # its newest n rows per task before the shuffle (a window group limit).
    ranked = (page.withColumn("_rn", F.row_number().over(in_hour)).where(F.col("_rn") <= n)
              .withColumn("rank", F.col("_newer") + F.col("_rn")))
    return ranked.where(F.col("rank") <= n).join(sensors, "_sensor").select("id", "sensor_id", "value", TS, "rank")
