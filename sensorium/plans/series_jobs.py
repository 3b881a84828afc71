"""Series jobs: the central bucketed query, statistics, grids and raw reading pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timeutil import instant
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.operators.aggregates import bucket_aggregate as bucket_aggregate_op
from sensorium.operators.aggregates import range_statistics as range_statistics_op
from sensorium.operators.requests import SeriesRequest, answer
from sensorium.operators.topk import newest_per_sensor
from sensorium.plans.common import AS_OF, YEAR_END, YEAR_START, tables


def sensor_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of every known sensor over the year, smoothed over five buckets.

    The smoothed value is the mean of the bucket means of the two previous, the
    current and the two next non-empty buckets; the sensor's unit is attached.
    """
    t = tables(spark, base)
    hourly = R.bucket_stats(t.measurements, R.HOUR, YEAR_START, YEAR_END)
    sm = S.smooth_centered(hourly, 5, value="mean", out="aggregated_value")
    sensors = t.sensors.select("sensor_id", "unit")
    return (sm.join(sensors, "sensor_id")
              .select("sensor_id", "time_bucket", "count", "aggregated_value", "unit"))


def bucket_aggregate(spark: SparkSession, base: str, interval: str = "1 week",
                     aggregation: str = "AVG") -> DataFrame:
    """Weekly (Monday-aligned) buckets over the year with the chosen aggregate and the count."""
    t = tables(spark, base)
    return bucket_aggregate_op(t.measurements, YEAR_START, YEAR_END, interval, aggregation)


def hourly_series(spark: SparkSession, base: str, weeks: int = 16) -> DataFrame:
    """Hourly mean series of the sixteen weeks before the as-of time: the training input."""
    t = tables(spark, base)
    start = instant(AS_OF) - timedelta(weeks=weeks)
    return R.hourly_series(t.measurements, start, AS_OF).select("sensor_id", "time_bucket", "value")


def range_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Mean, min, max, count and sample deviation per sensor over the year (count 0 when empty)."""
    t = tables(spark, base)
    return range_statistics_op(t.measurements, t.sensors, YEAR_START, YEAR_END)


DECEMBER = ("2024-12-01 00:00:00", "2025-01-01 00:00:00")


def _december_grid(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    hourly = R.hourly_series(t.measurements, *DECEMBER)
    return S.hourly_grid(hourly, *DECEMBER)


def gapfill_grid(spark: SparkSession, base: str) -> DataFrame:
    """Complete December hourly grid per sensor; empty hours carry NULL mean and count."""
    g = _december_grid(spark, base)
    return g.select("sensor_id", "time_bucket", "count", F.col("value").alias("aggregated_value"))


def gapfill_locf(spark: SparkSession, base: str) -> DataFrame:
    """December grid with empty hours taking the last observed hourly mean."""
    g = _december_grid(spark, base)
    return g.select("sensor_id", "time_bucket", F.col("value").alias("aggregated_value"),
                    F.col("locf").alias("filled_value"))


def gapfill_linear(spark: SparkSession, base: str) -> DataFrame:
    """December grid with empty hours interpolated linearly in time; ends stay NULL."""
    g = _december_grid(spark, base)
    return g.select("sensor_id", "time_bucket", F.col("value").alias("aggregated_value"),
                    F.col("linear").alias("filled_value"))


def interpolate_positional(spark: SparkSession, base: str) -> DataFrame:
    """December grid filled linearly by row position, the last value carried to the end."""
    g = _december_grid(spark, base)
    return g.select("sensor_id", "time_bucket", "value",
                    F.col("positional").alias("filled_value"))


def backfill(spark: SparkSession, base: str) -> DataFrame:
    """Positional fill whose remaining leading gaps take the next known value."""
    g = _december_grid(spark, base)
    return g.select("sensor_id", "time_bucket", "value", F.col("backfill").alias("filled_value"))


JUNE_CLOSED = ("2024-06-01 00:00:00", "2024-07-01 00:00:00")


def measurement_range(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings of every sensor in a closed time range, as stored."""
    t = tables(spark, base)
    m = t.measurements
    cond = R.time_filter(F.col(R.TS), JUNE_CLOSED[0], JUNE_CLOSED[1], end_inclusive=True)
    return m.where(cond).select("id", "sensor_id", "value", R.TS)


def latest_measurements(spark: SparkSession, base: str, limit: int = 1000,
                        skip: int = 0) -> DataFrame:
    """Each sensor's newest stored readings (one page), newest first, with their rank."""
    t = tables(spark, base)
    rows = newest_per_sensor(t.measurements, skip + limit)
    return (rows.where(F.col("rank") > skip)
                .select("sensor_id", (F.col("rank") - skip).cast("int").alias("rank"),
                        "id", "value", R.TS))


# Typical questions of a dashboard: the last week in detail, the last quarter, the whole year.
REQUESTS = {
    "week": SeriesRequest("2024-12-25", "2025-01-01", "6h", "avg", smoothing=3, fill="linear"),
    "quarter": SeriesRequest("2024-10-01", "2025-01-01", "1d", "max", fill="locf"),
    "year": SeriesRequest("2024-01-01", "2025-01-01", "1M", "min"),
}


def series_query(spark: SparkSession, base: str, requests: dict[str, SeriesRequest] = REQUESTS) -> DataFrame:
    """Answers of several series requests for all known sensors, tagged with the request's name."""
    t = tables(spark, base)
    found = None
    for name, request in requests.items():
        part = answer(t.measurements, request).select(F.lit(name).alias("request"), "*")
        found = part if found is None else found.unionByName(part)
    return found.join(t.sensors.select("sensor_id", "unit"), "sensor_id").select(
        "request", "sensor_id", "time_bucket", "count", "aggregated_value", "unit")
