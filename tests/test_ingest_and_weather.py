"""Payload parsing, idempotent loads, cursors, daylight saving and the sun's position."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from sensorium.operators import weather as Wt
from sensorium.sources import payloads as P

UTC = timezone.utc
PAYLOAD_SCHEMA = ("payload_id long, sensor_id string, box_id string, chunk_from timestamp, "
                  "chunk_to timestamp, fetched_at timestamp, http_status int, body string")


def _payloads(spark, bodies, status=200):
    t0 = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i + 1, "s1", "b1", t0, t0, t0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_reading_records_are_accepted_or_rejected(spark):
    # Made-up readings service response: three good records, then rejects.
    body = json.dumps([
        {"createdAt": "2024-01-01T00:10:00.000Z", "value": "10"},
        {"createdAt": "2024-01-01T02:50:00+02:00", "value": " 14.0 "},
        {"createdAt": "2024-01-01T01:00:00", "value": "2e1"},
        {"createdAt": "10:00:00", "value": "1"},
        {"createdAt": "2024-01-01T02:00:00Z", "value": "1,5"},
        {"createdAt": "2024-01-01T02:10:00Z", "value": None},
        {"createdAt": "2024-01-01T02:20:00Z", "value": "nan"},
        {"createdAt": "2024-02-30T02:20:00Z", "value": "1"},
        {"createdAt": "2024-01-01T02:20Z", "value": 7.5},
    ])
    recs = P.clean_reading_records(P.scan_reading_payloads(_payloads(spark, [body])))
    got = [(r["position"], r["measurement_timestamp"], r["value"], r["reason"])
           for r in recs.orderBy("position").collect()]
    assert got == [
        (1, datetime(2024, 1, 1, 0, 10), 10.0, None),
        (2, datetime(2024, 1, 1, 0, 50), 14.0, None),
        (3, datetime(2024, 1, 1, 1, 0), 20.0, None),
        (4, None, 1.0, "bad_time"),
        (5, datetime(2024, 1, 1, 2, 0), None, "bad_value"),
        (6, datetime(2024, 1, 1, 2, 10), None, "bad_value"),
        (7, datetime(2024, 1, 1, 2, 20), None, "bad_value"),
        (8, None, 1.0, "bad_time"),
        (9, datetime(2024, 1, 1, 2, 20), 7.5, None),
    ]


def test_body_shapes(spark):
    bodies = ['[]', '[{"createdAt":"2024-01-01T00:00:00Z","value":1}',
              '{"createdAt":"2024-01-01T00:00:00Z","value":1}',
              '[{"createdAt":"2024-01-01T00:00:00Z","value":1}] trailing', None]
    p = _payloads(spark, bodies)
    scan = P.scan_reading_payloads(p).orderBy("payload_id").collect()
    assert [(r["payload_id"], r["parse_error"]) for r in scan] == [(2, True), (3, True), (4, True)]
    ok = {r["payload_id"]: r["success"] for r in P.request_success(p).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: False, 5: False}


def _weather_body(times, values):
    # Made-up hourly weather response in the shape the weather service returns.
    return json.dumps({"timezone": "Europe/London", "hourly": {
        "time": times, "relative_humidity_2m": values, "cloud_cover": values,
        "wind_speed_10m": values, "global_tilted_irradiance": values}})


def test_repeated_and_skipped_local_hours(spark):
    autumn = ["2024-10-27T00:00", "2024-10-27T01:00", "2024-10-27T01:00", "2024-10-27T02:00"]
    spring = ["2024-03-31T00:00", "2024-03-31T01:00", "2024-03-31T02:00"]
    rows = [(1, "b", datetime(2024, 11, 1, tzinfo=UTC), date(2024, 10, 27), date(2024, 10, 27), 200,
             _weather_body(autumn, [90, 91, 92, None])),
            (2, "b", datetime(2024, 4, 1, tzinfo=UTC), date(2024, 3, 31), date(2024, 3, 31), 200,
             _weather_body(spring, [1, 2, 3]))]
    wp = spark.createDataFrame(rows, "fetch_id long, box_id string, fetched_at timestamp, start_date date, "
                                     "end_date date, http_status int, body string")
    sites = spark.createDataFrame([("b", 52.0, -1.5, "Europe/London")],
                                  "box_id string, latitude double, longitude double, timezone string")
    loc = Wt.localized_weather(P.scan_weather_documents(wp), sites)
    got = [(r["fetch_id"], r["position"], r["instant"]) for r in loc.orderBy("fetch_id", "position").collect()]
    assert got == [
        (1, 1, datetime(2024, 10, 26, 23)), (1, 2, datetime(2024, 10, 27, 0)),
        (1, 3, datetime(2024, 10, 27, 1)), (1, 4, datetime(2024, 10, 27, 2)),
        (2, 1, datetime(2024, 3, 31, 0)), (2, 2, datetime(2024, 3, 31, 1)),
        (2, 3, datetime(2024, 3, 31, 1)),
    ]
    w = Wt.hourly_weather(loc).where("time_bucket = '2024-10-27 02:00:00'").first()
    assert w["weather_humidity"] is None


def test_weather_instants_match_zoneinfo(spark, sf01):
    """Brute force: every localised weather slot agrees with Python's zone database."""
    from sensorium.sources.tables import read_table
    wp, sites = read_table(spark, sf01, "weather_payloads"), read_table(spark, sf01, "sites")
    loc = Wt.localized_weather(P.scan_weather_documents(wp), sites).collect()
    assert loc
    seen = {}
    for r in sorted(loc, key=lambda r: (r["fetch_id"], r["position"])):
        local = datetime.strptime(r["local_text"], "%Y-%m-%dT%H:%M")
        key = (r["fetch_id"], r["local_text"])
        fold = 1 if key in seen else 0
        seen[key] = True
        z = ZoneInfo(r["timezone"])
        aware = local.replace(tzinfo=z, fold=fold)
        back = aware.astimezone(UTC).astimezone(z).replace(tzinfo=None)
        expect = aware.astimezone(UTC).replace(tzinfo=None)
        if back != local:  # skipped hour: first valid instant after the gap
            expect = datetime(expect.year, expect.month, expect.day, expect.hour)
        assert r["instant"] == expect, (r["local_text"], r["timezone"], r["instant"], expect)


def test_solar_position_reference_case(spark):
    df = spark.createDataFrame([(datetime(2003, 10, 17, 19, 30, 30, tzinfo=UTC), 39.742476, -105.1786)],
                               "ts timestamp, lat double, lon double")
    el, az = Wt.solar_position(F.col("ts"), F.col("lat"), F.col("lon"), 820.0, 11.0)
    r = df.select(el.alias("el"), az.alias("az")).first()
    assert abs(r["el"] - 39.888) < 0.05 and abs(r["az"] - 194.340) < 0.05


def test_numbers_keep_their_digits(spark):
    # Made-up response body.
    body = '[{"createdAt": "a", "value": -0.60}, {"value": 100.00 , "createdAt": "b"}, {"value": "1,5"}, {"value": null}]'
    rows = spark.createDataFrame([(1, "s", body)], "payload_id long, sensor_id string, body string")
    got = P.scan_reading_payloads(rows).orderBy("position").collect()
    assert [r.value_text for r in got] == ["-0.60", "100.00", "1,5", None]


def test_only_whole_json_arrays_count_and_odd_elements_keep_their_place(spark):
    good = '{"createdAt":"2024-01-01T00:00:00Z","value":1.50}'
    bodies = [f'[{good},5,null,"text",[{good}]]', f"[{good}],[{good}]", "[{'value':1}]", f"[{good}]]",
              '[{"value":NaN}]', f" [ {good} , {good} ]\n", f"[{good},]", ""]
    p = _payloads(spark, bodies)
    scan = P.scan_reading_payloads(p).orderBy("payload_id", "position").collect()
    assert [(r["payload_id"], r["position"], r["value_text"]) for r in scan if not r["parse_error"]] == [
        (1, 1, "1.50"), (1, 2, None), (1, 3, None), (1, 4, None), (1, 5, None), (6, 1, "1.50"), (6, 2, "1.50")]
    assert [r["payload_id"] for r in scan if r["parse_error"]] == [2, 3, 4, 5, 7, 8]
    results = P.request_results(p).orderBy("payload_id").collect()
    assert [(r["success"], r["points_fetched"]) for r in results] == [
        (True, 1), (False, 0), (False, 0), (False, 0), (False, 0), (True, 2), (False, 0), (False, 0)]
    assert results[0]["last_timestamp_in_chunk"] == datetime(2024, 1, 1)
    assert results[1]["last_timestamp_in_chunk"] is None
