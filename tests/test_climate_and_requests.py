"""Local days when clocks change, neighbours against all pairs, and series requests."""

import math
import random
import statistics
from datetime import datetime, timedelta, timezone

import pytest

from sensorium.operators import climate as C
from sensorium.operators.requests import SeriesRequest, answer, compare_with_before


def test_local_days_of_23_and_25_hours(spark):
    start = datetime(2024, 3, 29, tzinfo=timezone.utc)
    rows = [("s", float(h % 30), start + timedelta(hours=h)) for h in range(24 * 5)]
    rows += [("s", 20.0, datetime(2024, 10, 26, tzinfo=timezone.utc) + timedelta(hours=h)) for h in range(72)]
    readings = spark.createDataFrame(rows, "sensor_id string, value double, measurement_timestamp timestamp")
    places = spark.createDataFrame([("s", "b", 52.0, 7.0, "Europe/Berlin")],
                                   "sensor_id string, box_id string, latitude double, longitude double, timezone string")
    by_day = {}
    for _, value, at in rows:
        summer = datetime(2024, 3, 31, 1, tzinfo=timezone.utc) <= at < datetime(2024, 10, 27, 1, tzinfo=timezone.utc)
        by_day.setdefault((at + timedelta(hours=2 if summer else 1)).date(), []).append(value)
    assert {23, 25} <= {len(v) for v in by_day.values()}
    for r in C.local_months(readings, places).collect():
        days = [v for d, v in by_day.items() if d.replace(day=1) == r.month]
        assert r.days == len(days) and r.summer_days == sum(max(v) >= 25 for v in days)
        assert math.isclose(r.mean_value, sum(sum(v) / len(v) for v in days) / len(days))


def test_nearby_places_equal_all_pairs(spark):
    rng = random.Random(1)
    places = [(f"b{i}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(250)]
    places += [("pole", 89.9, 10.0), ("pole2", 89.5, -170.0), ("east", 0.0, 179.9), ("west", 0.1, -179.9), ("same", 0.0, 179.9), (None, 1.0, 1.0), ("none", None, 1.0)]

    def km(a, b):
        x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)),
                 math.sin(math.radians(p))] for _, p, q in (a, b))
        return 6371 * math.acos(max(-1, min(1, sum(i * j for i, j in zip(x, y)))))

    known = [p for p in places if None not in p]
    df = spark.createDataFrame(places, "box_id string, latitude double, longitude double")
    for limit in (250.0, 1500.0):
        got = {(r.box_id, r.neighbour) for r in C.nearby_places(df, limit).collect()}
        assert got == {(a[0], b[0]) for a in known for b in known if a is not b and km(a, b) <= limit}
        assert {("east", "west"), ("pole", "pole2"), ("east", "same")} <= got


def test_differences_from_neighbours_equal_all_pairs_without_copying_values_for_each(spark):
    rng = random.Random(3)
    boxes = {f"b{i}": (rng.uniform(50, 53), rng.uniform(5, 25)) for i in range(40)}
    places = [(f"s{i}", f"b{i % 40}", *boxes[f"b{i % 40}"], "UTC") for i in range(45)] + [("nowhere", "x", None, 1.0, "UTC")]
    start = datetime(2024, 1, 6, tzinfo=timezone.utc)
    values = {(s, h): rng.uniform(-9, 9) for s, *_ in places for h in range(60) if rng.random() < 0.7}
    readings = spark.createDataFrame([(s, v, start + timedelta(hours=h)) for (s, h), v in values.items()],
                                     "sensor_id string, value double, measurement_timestamp timestamp")
    df = spark.createDataFrame(places, "sensor_id string, box_id string, latitude double, longitude double, timezone string")
    near = {}
    for r in C.nearby_places(df, 250.0).collect():
        near.setdefault(r.box_id, set()).add(r.neighbour)
    want = {}
    for s, box, *_ in places:
        for h in range(60):
            others = [values[o, h] for o, b, *_ in places if b in near.get(box, ()) and (o, h) in values]
            if (s, h) in values and others:
                want[s, start + timedelta(hours=h)] = values[s, h] - statistics.median(others)
    found = C.neighbour_differences(readings, df, 250.0)
    got = {(r.sensor_id, r.time_bucket.astimezone(timezone.utc)): r.difference for r in found.collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)
    # No join copies the values for each pair of stations: the readings are scanned once.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("isnan(value") == 1


def test_series_requests(spark):
    rows = [("s", float(m), datetime(2024, m, 10, tzinfo=timezone.utc)) for m in (1, 2, 5, 6)]
    readings = spark.createDataFrame(rows, "sensor_id string, value double, measurement_timestamp timestamp")

    def values(**choices):
        return [r.aggregated_value for r in answer(readings, SeriesRequest("2024-01-01", "2024-08-01", "1M", **choices)).orderBy("time_bucket").collect()]

    assert values() == [1, 2, 5, 6] and values(fill="locf") == [1, 2, 2, 2, 5, 6, 6]
    linear = values(fill="linear")
    assert linear[:2] + linear[4:] == [1, 2, 5, 6, None] and math.isclose(linear[2], 2 + 3 * 29 / 90)
    assert values(fill="locf", smoothing=3)[3:] == [3, 13 / 3, 17 / 3, 6]
    both = compare_with_before(readings, SeriesRequest("2024-05-01", "2024-07-01", "1M")).first()
    assert (both.max, both["min"], both.previous_max) == (6, 5, None)
    for wrong in ({"interval": "soon"}, {"aggregation": "mode"}, {"fill": "guess"}, {"smoothing": 0}, {"end": "2023-01-01"}):
        with pytest.raises(ValueError):
            SeriesRequest(**({"start": "2024-01-01", "end": "2024-02-01"} | wrong))
