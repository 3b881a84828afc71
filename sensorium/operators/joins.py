"""Joins of readings with per-key time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators import readings as R


def readings_in_windows(measurements: DataFrame, windows: DataFrame, start: str, end: str,
                        key: str = "sensor_id") -> DataFrame:
    """Valid readings inside per-key windows ``[start, end)`` (a range join).

    Each window is expanded to the UTC days it touches and joined on
    ``(key, day)``, then the exact range is applied. The equi-join key thus
    includes the day, so a sensor with a large share of all readings is spread
    over many join partitions instead of landing in one. A reading inside
    several windows appears once per window, carrying that window's columns.
    """
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    w = windows.withColumn("_day", F.explode(F.sequence(F.to_date(F.col(start)), last_day)))
    ts = F.col(R.TS)
    r = R.between_extremes(R.valid_readings(measurements), windows, F.col(start), F.col(end))
    r = r.withColumn("_day", F.to_date(ts))
    return (r.join(w, [key, "_day"]).where((ts >= F.col(start)) & (ts < F.col(end)))
             .drop("_day"))
