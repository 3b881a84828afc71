"""Jobs with side effects write what they promise under the folder they are given."""

from __future__ import annotations

import csv
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorium.plans import export_jobs, ingest_jobs
from sensorium.sources.tables import read_table


@pytest.fixture()
def store():
    d = tempfile.mkdtemp(prefix="sensorium-run-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def test_station_metadata_sync_writes_snapshots_and_quarantine(spark, sf01, store):
    out = ingest_jobs.run_station_metadata_sync(spark, sf01, store)
    stations = spark.read.parquet(out["stations"])
    sensors = spark.read.parquet(out["sensors"])
    expect = ingest_jobs.station_metadata_sync(spark, sf01)
    assert stations.count() == expect.count()
    assert sensors.count() == read_table(spark, sf01, "sensors").count() + ingest_jobs.sensor_sync(spark, sf01).count()
    new = {r["box_id"] for r in spark.read.parquet(out["new_stations"]).collect()}
    assert new == {r["box_id"] for r in expect.where("is_new").collect()}
    q = spark.read.parquet(out["quarantine"])
    invalid = ingest_jobs.station_scan(spark, sf01).where(~F.col("valid")).count()
    assert q.count() == invalid


def test_csv_exports_have_headers_and_iso_times(spark, sf001, store):
    raw = export_jobs.run_raw_export(spark, sf001, os.path.join(store, "raw"))
    files = glob.glob(os.path.join(raw, "*.csv"))
    assert files
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["id", "sensor_id", "value", "measurement_timestamp"]
    assert rows[1][3].endswith("Z") and "T" in rows[1][3] and len(rows[1][3]) == 24
    series = export_jobs.run_export_series_csv(spark, sf001, os.path.join(store, "series"))
    folders = [d for d in os.listdir(series) if d.startswith("sensor_id=")]
    assert len(folders) == export_jobs.export_series_csv(spark, sf001).select("sensor_id").distinct().count()
    with pytest.raises(ValueError):
        export_jobs.smoothed_series(read_table(spark, sf001, "measurements"), None, None, "1 hour")


def test_quality_weather_and_registry_writers(spark, sf001, store):
    from sensorium.plans import dimension_jobs, forecast_jobs, weather_jobs
    v = spark.read.parquet(dimension_jobs.run_integrity_check(spark, sf001, os.path.join(store, "dq")))
    assert v.count() == dimension_jobs.integrity_check(spark, sf001).count()
    w = spark.read.parquet(weather_jobs.run_weather_load(spark, sf001, os.path.join(store, "weather")))
    assert w.count() == weather_jobs.weather_load(spark, sf001).count()
    assert w.groupBy("box_id", "time_bucket").count().where("count > 1").count() == 0
    r = spark.read.parquet(forecast_jobs.run_registry_upsert(spark, sf001, os.path.join(store, "reg")))
    assert r.count() == forecast_jobs.registry_upsert(spark, sf001).count()
