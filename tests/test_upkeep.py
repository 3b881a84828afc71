"""Upkeep runners: repairs lose no row, canonical codes and units are stable; histogram edges."""

import os

from pyspark.sql import functions as F

from sensorium.operators.aggregates import histogram
from sensorium.plans import upkeep_jobs as U


def test_repair_keeps_or_explains_every_row(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    out = U.run_measurement_repair(spark, base, str(tmp_path))
    kept, removed = spark.read.parquet(out["measurements"]), spark.read.parquet(out["removed"])
    stored = spark.read.parquet(f"{base}/measurements.parquet")
    assert kept.count() + removed.agg(F.sum("copies")).first()[0] == stored.count()
    assert {r.reason for r in removed.select("reason").distinct().collect()} == {
        "unknown sensor", "value not finite", "repeated"}
    sensors = spark.read.parquet(f"{base}/sensors.parquet")
    assert U._repaired(kept, sensors).exceptAll(kept.select("id", "sensor_id", "value", "measurement_timestamp")).isEmpty()


def test_canonical_types_and_units_are_stable(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    types = spark.read.parquet(U.run_sensor_type_normalization(spark, base, str(tmp_path / "types")))
    assert types.where(~U._canonical_type(F.col("sensor_type")).eqNullSafe(F.col("sensor_type"))).isEmpty()
    units = spark.read.parquet(U.run_unit_mapping(spark, base, str(tmp_path / "units")))
    own = units.where("unit = canonical_unit")
    assert not own.isEmpty() and own.where("factor <> 1").isEmpty()


def test_histogram_counts_lie_between_the_printed_edges(spark):
    values = [i / 10 for i in range(0, 31)] + [0.7 * i / 30 for i in range(31)]
    rows = spark.createDataFrame([("s", v) for v in values], "sensor_id string, value double")
    for b in histogram(rows).collect():
        inside = [v for v in values if b.lower <= v and (v < b.upper or b.bin == 30)]
        assert b["count"] == len(inside), b
