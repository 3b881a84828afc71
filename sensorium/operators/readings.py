"""Valid readings and bucketed series.

A *valid reading* has a finite value (NaN and infinities are dropped; the
upstream error value -999 is an ordinary number). Readings re-fetched or
replayed under a new id repeat a ``(sensor_id, measurement_timestamp)`` pair;
each pair counts once, with its lowest value.

Bucketing is the heart of every series query, so it is planned for skew. The
lowest value per ``(sensor_id, bucket, instant)`` is taken with a map-side
partial aggregate, so replayed copies of a reading collapse before any
shuffle, and the shuffle key includes the instant, so even a sensor-hour
holding a large share of all readings spreads over many tasks. The bucket
statistics are then combined from partial aggregates, so the second shuffle
moves at most one row per task, sensor and bucket. Everything downstream
works on the aggregated series, whose length per sensor is bounded by the
number of buckets in the time range, not by the number of readings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timeutil import Interval, ts_lit

TS = "measurement_timestamp"
HOUR = Interval(micros=3_600_000_000)


def is_finite(value: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return (value.isNotNull() & ~F.isnan(value)
            & (value != F.lit(float("inf"))) & (value != F.lit(float("-inf"))))


def time_filter(ts: Column, start: str | datetime | None, end: str | datetime | None,
                end_inclusive: bool = False) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(start))
    if end is not None:
        cond = cond & ((ts <= ts_lit(end)) if end_inclusive else (ts < ts_lit(end)))
    return cond


def valid_readings(measurements: DataFrame, start=None, end=None) -> DataFrame:
    """Readings with a finite value in ``[start, end)``; repeats not yet removed.

    The range predicate is on the raw timestamp so it reaches the Parquet scan.
    """
    m = measurements.select("sensor_id", "value", TS)
    return m.where(is_finite(F.col("value")) & time_filter(F.col(TS), start, end))


def between_extremes(readings: DataFrame, wanted: DataFrame, first: Column, last: Column) -> DataFrame:
    """Readings from the earliest ``first`` up to the latest ``last`` of ``wanted``.

    The bounds are scalar subqueries, which Spark evaluates first and pushes into the scan,
    so questions about a short time do not read the whole history.
    """
    ts = F.col(TS)
    return readings.where((ts >= wanted.select(F.min(first)).scalar())
                          & (ts < wanted.select(F.max(last)).scalar()))


def bucket_stats(measurements: DataFrame, interval: Interval = HOUR, start=None, end=None,
                 extra_keys: dict[str, Column] | None = None,
                 prefiltered: bool = False) -> DataFrame:
    """Per ``(sensor_id, time_bucket)``: count, sum, mean, min and max of valid readings.

    ``extra_keys`` adds grouping columns computed from the reading (for
    example a period tag); rows where any of them is NULL are dropped.
    Repeated ``(sensor_id, measurement_timestamp)`` pairs count once with
    their lowest value.
    """
    r = measurements if prefiltered else valid_readings(measurements, start, end)
    keys = ["sensor_id", "time_bucket"]
    r = r.withColumn("time_bucket", interval.bucket(F.col(TS)))
    if extra_keys:
        for name, expr in extra_keys.items():
            r = r.withColumn(name, expr).where(F.col(name).isNotNull())
        keys = ["sensor_id", *extra_keys.keys(), "time_bucket"]
    dedup = r.groupBy(*keys, TS).agg(F.min("value").alias("value"))
    return dedup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").alias("sum"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def hourly_series(measurements: DataFrame, start=None, end=None) -> DataFrame:
    """``(sensor_id, time_bucket, value, count)``: hourly means, empty hours absent."""
    b = bucket_stats(measurements, HOUR, start, end)
    return b.select("sensor_id", "time_bucket", F.col("mean").alias("value"), "count")


def dedup_readings(measurements: DataFrame, start=None, end=None) -> DataFrame:
    """Valid readings with one row per ``(sensor_id, measurement_timestamp)``, lowest value.

    The minimum is pre-aggregated map-side, so replayed copies collapse before the shuffle.
    """
    r = valid_readings(measurements, start, end)
    return r.groupBy("sensor_id", TS).agg(F.min("value").alias("value"))
