"""Physical plan properties: range filters reach the scan, windows are partitioned,
no row-at-a-time Python runs in the series jobs, raw readings are shuffled once."""

from __future__ import annotations

import pytest

from sensorium.plans import  ingest_jobs, series_jobs
from sensorium.streaming import hourly_rollup


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_scan(spark, sf001):
    p = plan(series_jobs.sensor_aggregate(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "measurements" in line]
    assert scan and "measurement_timestamp" in scan[0].split("PushedFilters:")[1]
    assert "ReadSchema: struct<sensor_id:string,value:double,measurement_timestamp:timestamp>" in scan[0]


def test_copies_collapse_before_the_shuffle(spark, sf001):
    """Lowest value per reading is pre-aggregated map-side; the bucket statistics shuffle
    partial aggregates; the window shuffles only the bucketed series."""
    p = plan(series_jobs.sensor_aggregate(spark, sf001))
    lines = p.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(sensor_id" in line]
    assert len(exchanges) == 3
    raw = exchanges[-1]
    assert "measurement_timestamp" in lines[raw]
    assert "partial_min" in lines[raw + 1]


@pytest.mark.parametrize("job", [ingest_jobs.measurement_scan, ingest_jobs.measurement_clean,
                                 ingest_jobs.normalize_timestamps], ids=lambda j: j.__name__)
def test_reading_records_carry_no_copy_of_their_body(spark, sf001, job):
    """What a body's elements repeat is its ids; its text or parsed array would cost memory by its square."""
    p = plan(job(spark, sf001))
    generate = next(line for line in p.splitlines() if "Generate posexplode" in line)
    repeated = generate.rsplit(", false, [_pos", 1)[0].rsplit(", [", 1)[1]
    assert {c.split("#")[0] for c in repeated.rstrip("]").split(", ")} <= {"payload_id", "sensor_id"}


def test_a_stream_batch_shuffles_its_logged_readings_once(spark, tmp_path):
    log = spark.createDataFrame([], "sensor_id string, measurement_timestamp timestamp, value double, "
                                    "batch_id long, date date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log.write.mode("append").parquet(f"{tmp_path}/log")
        p = plan(hourly_rollup.touched_hours(spark.read.parquet(f"{tmp_path}/log"), 0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert p.count("Exchange hashpartitioning") == 2
