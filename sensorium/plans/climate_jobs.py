"""Climate jobs: monthly climate of each thermometer, and thermometers that disagree with their area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import climate as C
from sensorium.plans.common import tables

NEIGHBOUR_KM = 250.0


def _places(t) -> DataFrame:
    return C.thermometers(t.sensors, t.stations, t.sites)


def climate_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean, extremes and counts of frost, ice, summer and hot days per thermometer and local month."""
    t = tables(spark, base)
    return C.local_months(t.measurements, _places(t))


def neighbour_bias(spark: SparkSession, base: str, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """How far each thermometer lies from the stations around it, month by month.

    A lasting bias points to a faulty sensor, direct sun or a wall nearby.
    """
    t = tables(spark, base)
    return C.monthly_bias(C.neighbour_differences(t.measurements, _places(t), within_km))
