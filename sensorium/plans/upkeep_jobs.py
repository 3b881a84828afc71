"""Upkeep jobs: canonical units and types, retired stations, holes in the history, repairs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import ts_lit
from sensorium.operators import readings as R
from sensorium.plans.common import AS_OF, tables
from sensorium.sources import sinks

# Canonical unit, multiplier and divisor of the units that are converted or respelled.
UNITS = {
    "℃": ("°C", 1.0, 1.0),
    "C": ("°C", 1.0, 1.0),
    "Pa": ("hPa", 1.0, 100.0),
    "m/s": ("km/h", 3.6, 1.0),
}


def _spelled(unit: Column) -> Column:
    """A unit without outer blanks and with Greek mu as micro sign."""
    return F.translate(F.regexp_replace(unit, r"(?U)^\s+|\s+$", ""), "μ", "µ")


def _by_unit(unit: Column, choose, other: Column) -> Column:
    found = other
    for name, rule in UNITS.items():
        found = F.when(unit == name, choose(*rule)).otherwise(found)
    return found


def unit_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Every valid reading of a known sensor in the canonical unit of its quantity."""
    t = tables(spark, base)
    units = t.sensors.groupBy("sensor_id").agg(_spelled(F.min("unit")).alias("_unit"))
    unit, value = F.col("_unit"), F.col("value")
    return R.dedup_readings(t.measurements).join(units, "sensor_id").select(
        "sensor_id", "measurement_timestamp",
        _by_unit(unit, lambda _, times, over: value * times / over, value).alias("value"),
        _by_unit(unit, lambda name, *_: F.lit(name), unit).alias("unit"))


def run_unit_mapping(spark: SparkSession, base: str, out: str) -> str:
    """Write each stored unit with its canonical unit and factor (a new snapshot under ``out``)."""
    stored = tables(spark, base).sensors.select("unit").distinct()
    unit = _spelled(F.col("unit"))
    return sinks.write_snapshot(stored.select(
        "unit", _by_unit(unit, lambda name, *_: F.lit(name), unit).alias("canonical_unit"),
        _by_unit(unit, lambda _, times, over: F.lit(times / over), F.lit(1.0)).alias("factor")), out)


def _canonical_type(code: Column) -> Column:
    """A type code without white space and with a to z in upper case; NULL if nothing is left."""
    bare = F.regexp_replace(code, r"(?U)\s", "")
    return F.nullif(F.translate(bare, string.ascii_lowercase, string.ascii_uppercase), F.lit(""))


def sensor_type_normalization(spark: SparkSession, base: str) -> DataFrame:
    """The type codes stored at each station, their canonical codes and numbers of sensors."""
    stored = tables(spark, base).sensors.groupBy("box_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("sensor_count"))
    return stored.select("box_id", "sensor_type",
                         _canonical_type(F.col("sensor_type")).alias("canonical_type"), "sensor_count")


def run_sensor_type_normalization(spark: SparkSession, base: str, out: str) -> str:
    """Write the sensors with canonical type codes (a new snapshot under ``out``)."""
    sensors = tables(spark, base).sensors
    return sinks.write_snapshot(
        sensors.withColumn("sensor_type", _canonical_type(F.col("sensor_type"))), out)


def stale_stations(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 31) -> DataFrame:
    """Stations whose newest reading is more than ``days`` before ``as_of``, with their sensors."""
    t = tables(spark, base)
    newest = R.valid_readings(t.measurements).groupBy("sensor_id").agg(F.max(R.TS).alias("_newest"))
    owned = (t.sensors.select("sensor_id", "box_id").join(newest, "sensor_id", "left")
             .groupBy("box_id").agg(F.max("_newest").alias("_newest"),
                                    F.array_sort(F.collect_set("sensor_id")).alias("_ids")))
    found = t.stations.join(owned, "box_id", "left").select(
        "box_id", "name", F.greatest("last_measurement_at", "_newest").alias("last_reading_at"),
        "last_data_fetched",
        F.coalesce("_ids", F.array().cast("array<string>")).alias("sensor_ids"))
    return found.where(F.col("last_reading_at") < ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS"))


def refetch_plan(spark: SparkSession, base: str, chunk_days: int = 4) -> DataFrame:
    """Requests that refetch holes of over 24 hours before each station's cursor.

    A hole never lies within one UTC day, so the first and last reading of each day are
    enough to find it, and a busy sensor's readings are combined before they are shuffled.
    """
    t = tables(spark, base)
    cursor = F.col("last_data_fetched")
    spans = (t.stations.where(cursor.isNotNull())
             .select("box_id", F.greatest("created_at", cursor - F.expr("INTERVAL 365 DAYS")).alias("_from"),
                     cursor.alias("_to")).where("_from < _to")
             .join(t.sensors.select("sensor_id", "box_id").distinct(), "box_id"))
    days = (t.measurements.select("sensor_id", R.TS).join(spans, "sensor_id")
            .where(F.col(R.TS).between(F.col("_from"), F.col("_to")))
            .groupBy("box_id", "sensor_id", F.to_date(R.TS))
            .agg(F.min(R.TS).alias("first"), F.max(R.TS).alias("last"))
            .select("box_id", "sensor_id", "first", "last"))
    ends = spans.select("box_id", "sensor_id", F.explode(F.array("_from", "_to")).alias("first"))
    marks = days.unionByName(ends.withColumn("last", F.col("first")))
    before = Window.partitionBy("box_id", "sensor_id").orderBy("first", "last")
    holes = (marks.select("box_id", "sensor_id", F.lag("last").over(before).alias("hole_from"),
                          F.col("first").alias("hole_to"))
             .where(F.col("hole_to") > F.col("hole_from") + F.expr("INTERVAL 24 HOURS")))
    step = F.expr(f"INTERVAL {chunk_days} DAYS")
    starts = F.sequence("hole_from", F.col("hole_to") - F.expr("INTERVAL 1 MICROSECOND"), step)
    return (holes.withColumn("chunk_from", F.explode(starts))
            .withColumn("chunk_to", F.least(F.col("chunk_from") + step, F.col("hole_to"))))


def _repaired(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    sound = measurements.where(R.is_finite(F.col("value")))
    best = sound.groupBy("sensor_id", R.TS).agg(
        F.min(F.struct("value", F.col("id").isNull(), "id")).alias("best"))
    return (best.join(sensors.select("sensor_id"), "sensor_id", "left_semi")
            .select("best.id", "sensor_id", "best.value", R.TS))


def measurement_repair(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings with finite values and known sensors, one per sensor and instant."""
    t = tables(spark, base)
    return _repaired(t.measurements, t.sensors)


def run_measurement_repair(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the repaired readings and the removed rows with their reasons as new snapshots.

    Equal removed rows are stored once with their number in ``copies``, so the rows of both
    tables, copies counted, are as many as the stored ones.
    """
    t = tables(spark, base)
    kept_path = sinks.write_snapshot(_repaired(t.measurements, t.sensors), f"{out}/measurements")
    columns = t.measurements.columns
    kept = spark.read.parquet(kept_path).select(*[F.col(c).alias(f"_{c}") for c in columns])
    stored = t.measurements.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    known = t.sensors.select(F.col("sensor_id").alias("_known")).distinct()
    removed = (stored.join(kept.withColumn("_kept", F.lit(1)), same, "left")
               .join(known, F.col("sensor_id") == F.col("_known"), "left")
               .withColumn("copies", F.col("copies") - F.coalesce("_kept", F.lit(0))).where("copies > 0"))
    reason = (F.when(F.col("_known").isNull(), "unknown sensor")
              .when(~R.is_finite(F.col("value")), "value not finite").otherwise("repeated"))
    return {"measurements": kept_path, "removed": sinks.write_snapshot(
        removed.select(*columns, "copies", reason.alias("reason")), f"{out}/removed")}
