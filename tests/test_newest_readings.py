"""Pages of the newest readings: the second scan is bounded in time and loses no row."""

from datetime import datetime, timedelta, timezone

from test_plans import plan
from sensorium.operators.topk import newest_per_sensor


def test_page_reads_only_recent_days_and_counts_copies_once(spark, tmp_path):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(i, "busy", float(i % 7), start + timedelta(hours=i)) for i in range(2400)]
    rows += [(5000 + i, "busy", 1.0, start + timedelta(hours=2399)) for i in range(5)]
    rows += rows[2300:2400] * 20
    rows += [(9000 + i, "rare", 0.0, start + timedelta(days=97, hours=i)) for i in range(3)]
    table = spark.createDataFrame(rows, "id long, sensor_id string, value double, measurement_timestamp timestamp")
    table.write.parquet(f"{tmp_path}/readings")
    page = newest_per_sensor(spark.read.parquet(f"{tmp_path}/readings"), 60)
    expected = []
    for sensor in ("busy", "rare"):
        own = sorted({(r[3], r[0]) for r in rows if r[1] == sensor}, reverse=True)[:60]
        expected += [(sensor, rank, id_) for rank, (_, id_) in enumerate(own, 1)]
    assert sorted((r["sensor_id"], r["rank"], r["id"]) for r in page.collect()) == expected
    assert "GreaterThanOrEqual(measurement_timestamp,2024-04-0" in plan(page)
    assert "hashpartitioning(_sensor" in plan(page) and "hashpartitioning(sensor_id" not in plan(page)


def test_no_readings_give_no_page(spark):
    empty = spark.createDataFrame([], "id long, sensor_id string, value double, measurement_timestamp timestamp")
    assert newest_per_sensor(empty, 10).count() == 0
