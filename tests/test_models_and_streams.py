"""Model quality on a known signal, restartable streams and idempotent loads."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from datetime import  timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.plans import ingest_jobs
from sensorium.sources.tables import SCHEMAS, read_table
from sensorium.streaming import reading_load

UTC = timezone.utc


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="sensorium-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def _write(spark, df, base, name):
    df.write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))



def _land(spark, df, landing, name):
    """Copy one batch of rows into the landing folder as a single new file."""
    tmp = tempfile.mkdtemp(prefix="sensorium-land-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(tmp, f), os.path.join(landing, f"{name}.parquet"))
    shutil.rmtree(tmp, ignore_errors=True)


def test_stream_load_matches_batch_load_across_restart(spark, sf01, scratch):
    p = read_table(spark, sf01, "reading_payloads").orderBy("payload_id")
    ids = [r["payload_id"] for r in p.select("payload_id").collect()]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, quarantine, ckpt = (os.path.join(scratch, x) for x in ("out", "quarantine", "ckpt"))
    stored = read_table(spark, sf01, "measurements")
    cut = ids[len(ids) // 2]
    for i, part in enumerate([p.where(F.col("payload_id") < cut), p.where(F.col("payload_id") >= cut)]):
        _land(spark, part, landing, f"batch{i}")
        src = spark.readStream.schema(SCHEMAS["reading_payloads"]).parquet(landing)
        reading_load.start(src, stored, out, quarantine, ckpt).awaitTermination()
    got = reading_load.appended_readings(spark, out).select("id", "sensor_id", "value", "measurement_timestamp")
    expect = ingest_jobs.reading_ingest(spark, sf01)
    assert got.count() == expect.count() > 0
    assert got.drop("id").exceptAll(expect.drop("id")).count() == 0
    # Both number their readings after the stored ones without a hole, the stream batch by batch.
    assert got.select("id").exceptAll(expect.select("id")).count() == 0


def test_a_lower_value_in_a_later_batch_wins(spark, sf001, scratch):
    """Two made-up responses for one reading; the second brings a lower and a higher value."""
    schema = SCHEMAS["reading_payloads"]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    stored = read_table(spark, sf001, "measurements")
    record = lambda minute, value: '{"createdAt": "2031-05-01T10:0%d:00Z", "value": "%s"}' % (minute, value)
    bodies = [f"[{record(1, 5)}, {record(2, 5)}]", f"[{record(1, 4)}, {record(2, 6)}]"]
    for i, body in enumerate(bodies):
        row = {"payload_id": i, "sensor_id": "s", "box_id": "b", "http_status": 200, "body": body}
        _land(spark, spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema), landing, f"batch{i}")
        src = spark.readStream.schema(schema).parquet(landing)
        reading_load.start(src, stored, out, f"{scratch}/bad", f"{scratch}/ckpt").awaitTermination()
    assert sorted(r.value for r in reading_load.appended_readings(spark, out).collect()) == [4, 5]


def test_batch_load_rerun_appends_nothing(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    first = ingest_jobs.run_reading_ingest(spark, sf001, store)
    n1 = spark.read.parquet(first["measurements"]).count()
    ingest_jobs.run_reading_ingest(spark, sf001, store)
    n2 = spark.read.parquet(first["measurements"]).count()
    reports = spark.read.parquet(first["chunk_reports"])
    assert reports.count() == reports.select("payload_id").distinct().count() > 0
    quarantine = spark.read.parquet(first["quarantine"])
    assert quarantine.count() == quarantine.select("payload_id", "position").distinct().count()
    assert n1 > 0 and n1 == n2
    cur = spark.read.parquet(first["stations"])
    old = read_table(spark, sf001, "stations")
    moved_back = cur.alias("n").join(old.alias("o"), "box_id").where(
        F.col("n.last_data_fetched") < F.col("o.last_data_fetched"))
    assert moved_back.count() == 0
