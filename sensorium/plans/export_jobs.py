"""Exports: raw readings and smoothed series as CSV files."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorium.functions.timeutil import instant, parse_interval
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.operators.topk import newest_per_sensor
from sensorium.plans.common import AS_OF, tables
from sensorium.sources import sinks

RAW_EXPORT_LIMIT = 1_000_000


def raw_export(spark: SparkSession, base: str, limit: int = RAW_EXPORT_LIMIT) -> DataFrame:
    """Each known sensor's newest stored readings (up to a million), identical rows once."""
    t = tables(spark, base)
    m = t.measurements.join(t.sensors.select("sensor_id"), "sensor_id", "left_semi")
    return newest_per_sensor(m, limit).select("id", "sensor_id", "value", R.TS)


def run_raw_export(spark: SparkSession, base: str, out: str) -> str:
    """Write the raw export as CSV with a header; times as UTC ISO text with milliseconds."""
    sinks.write_csv(raw_export(spark, base), out)
    return out


def smoothed_series(measurements: DataFrame, start, end, interval: str = "1h",
                    smoothing: int = 3) -> DataFrame:
    """Bucketed means smoothed over ``smoothing`` non-empty buckets.

    The interval text must be digits followed by one of ``s, m, h, d, w``.
    """
    if not isinstance(interval, str) or not re.fullmatch(r"[0-9]+[smhdw]", interval):
        raise ValueError(f"interval must be digits followed by s, m, h, d or w: {interval!r}")
    width = parse_interval(interval, short_units="smhdw")
    b = R.bucket_stats(measurements, width, start, end)
    return S.smooth_centered(b, smoothing, value="mean", out="smoothed_value").select(
        "sensor_id", "time_bucket", "smoothed_value")


def export_series_csv(spark: SparkSession, base: str, days: int = 7, interval: str = "1h",
                      smoothing: int = 3) -> DataFrame:
    """Each sensor's smoothed hourly series of the last week, the rows the CSV export writes."""
    t = tables(spark, base)
    start = instant(AS_OF) - timedelta(days=days)
    return smoothed_series(t.measurements, start, AS_OF, interval, smoothing)


def run_export_series_csv(spark: SparkSession, base: str, out: str) -> str:
    """Write the smoothed series as CSV with a header, one folder per sensor."""
    sinks.write_csv(export_series_csv(spark, base), out, partition_by=["sensor_id"])
    return out
