"""Dimension jobs: station pages, sensor pages, lookups, metadata and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import dimensions as Dm
from sensorium.operators import readings as R
from sensorium.plans.common import tables
from sensorium.sources import sinks
from sensorium.sources.tables import SCHEMAS

STATION_COLUMNS = [f.name for f in SCHEMAS["stations"].fields]


def station_page(spark: SparkSession, base: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of stations in id order, all stored columns plus the position."""
    st = tables(spark, base).stations
    return Dm.page(st, "box_id", skip, limit).select(*STATION_COLUMNS, "position")


def station_sensors(spark: SparkSession, base: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """For every stored station, the first page of its sensors in id order."""
    t = tables(spark, base)
    known = t.sensors.join(t.stations.select("box_id").distinct(), "box_id", "left_semi")
    p = Dm.page_per_group(known, "box_id", "sensor_id", skip, limit)
    return p.select("box_id", "position", "sensor_id", "title", "sensor_type", "unit", "icon")


def dimension_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stored sensor row and station name for every sensor id that occurs in the readings."""
    t = tables(spark, base)
    seen = t.measurements.select("sensor_id").distinct()
    names = t.stations.select("box_id", F.col("name").alias("station_name"))
    return (t.sensors.join(seen, "sensor_id", "left_semi").join(names, "box_id", "left")
             .select("sensor_id", "box_id", "title", "sensor_type", "unit", "station_name"))


def attach_sensor_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Reading count and mean per known sensor, labelled with unit, title, station and zone."""
    t = tables(spark, base)
    d = R.dedup_readings(t.measurements)
    stats = d.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count"),
                                       F.avg("value").alias("mean_value"))
    names = t.stations.select("box_id", F.col("name").alias("station_name"))
    zones = t.sites.select("box_id", "timezone")
    return (stats.join(t.sensors.select("sensor_id", "unit", "title", "box_id"), "sensor_id")
                 .join(names, "box_id", "left").join(zones, "box_id", "left")
                 .select("sensor_id", "reading_count", "mean_value", "unit", "title", "box_id",
                         "station_name", "timezone"))


def integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """All key, reference, not-null and length violations of stations, sensors and readings."""
    t = tables(spark, base)
    return Dm.integrity_violations(t.stations, t.sensors, t.measurements)


def run_integrity_check(spark: SparkSession, base: str, out: str) -> str:
    """Write the violation list as a data-quality table (a new snapshot under ``out``)."""
    v = integrity_check(spark, base).withColumn("checked_at", F.current_timestamp())
    return sinks.write_snapshot(v, out)
