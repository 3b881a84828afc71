"""Small hand-built series with known answers: buckets, gaps, windows, folds and metrics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorium.functions.timeutil import parse_interval
from sensorium.operators import aggregates as A
from sensorium.operators import evaluation as Ev
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.operators.aggregates import check_aggregation

UTC = timezone.utc


def ts(h, m=0, day=1):
    return datetime(2024, 1, day, h, m, tzinfo=UTC)


@pytest.fixture()
def g1(spark):
    rows = [(1, "s", 10.0, ts(0, 10)), (2, "s", 14.0, ts(0, 50)), (3, "s", 20.0, ts(1)),
            (4, "s", 50.0, ts(4, 30)), (5, "s", 99.0, ts(6))]
    return spark.createDataFrame(rows, "id long, sensor_id string, value double, measurement_timestamp timestamp")


def _values(df, col, order="time_bucket"):
    return [r[0] for r in df.orderBy(order).select(col).collect()]


def test_half_open_statistics(g1):
    d = R.dedup_readings(g1, ts(0), ts(6))
    r = d.agg(F.count("*"), F.avg("value"), F.min("value"), F.max("value"), F.stddev_samp("value")).first()
    assert r[0] == 4 and r[1] == 23.5 and r[2] == 10 and r[3] == 50
    assert math.isclose(r[4], 18.138357, rel_tol=1e-6)


def test_closed_range_keeps_the_end(g1):
    assert g1.where(R.time_filter(F.col(R.TS), ts(0), ts(6), end_inclusive=True)).count() == 5


def test_hourly_means_and_counts(g1):
    h = R.bucket_stats(g1, R.HOUR, ts(0), ts(6))
    assert _values(h, "mean") == [12.0, 20.0, 50.0]
    assert _values(h, "count") == [2, 1, 1]


def test_grid_fills(g1):
    hourly = R.hourly_series(g1, ts(0), ts(6))
    g = S.hourly_grid(hourly, ts(0), ts(6))
    assert _values(g, "value") == [12.0, 20.0, None, None, 50.0, None]
    assert _values(g, "count") == [2, 1, None, None, 1, None]
    assert _values(g, "locf") == [12.0, 20.0, 20.0, 20.0, 50.0, 50.0]
    assert _values(g, "linear") == [12.0, 20.0, 30.0, 40.0, 50.0, None]
    assert _values(g, "positional") == [12.0, 20.0, 30.0, 40.0, 50.0, 50.0]


def test_grid_leading_gap_and_backfill(spark):
    rows = [("s", ts(2), 5.0, 1), ("s", ts(4), 9.0, 1)]
    h = spark.createDataFrame(rows, "sensor_id string, time_bucket timestamp, value double, count long")
    g = S.hourly_grid(h, ts(0), ts(6))
    assert _values(g, "locf") == [None, None, 5.0, 5.0, 9.0, 9.0]
    assert _values(g, "backfill") == [5.0, 5.0, 5.0, 7.0, 9.0, 9.0]


def test_smoothing_even_window_acts_as_odd(g1):
    h = R.bucket_stats(g1, R.HOUR, ts(0), ts(6))
    for n in (3, 4):
        v = _values(S.smooth_centered(h, n, value="mean"), "smoothed")
        assert [round(x, 6) for x in v] == [16.0, 27.333333, 35.0]
    with pytest.raises(ValueError):
        S.smooth_centered(h, 0)


def _series(spark, values, sensor="s"):
    rows = [(sensor, datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=i), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sensor_id string, time_bucket timestamp, value double")


def test_rolling_anomalies(spark):
    s = _series(spark, [1, 1, 1, 1, 1, 10, 1, 1, 1, 1])
    assert _values(S.rolling_anomalies(s, 20), "value") == [10.0]
    assert S.rolling_anomalies(s, 5).count() == 0


@pytest.mark.parametrize("strict", [False, True])
def test_long_rolling_frames_equal_plain_ones(spark, monkeypatch, strict):
    values = [-1, -1, *[1e6 + 7 * math.sin(i) for i in range(200)], -1, *[1e6 + 0.1] * 190, 3.0, 4.0]
    s = _series(spark, values).withColumn("value", F.when(F.col("value") > 0, F.col("value")))
    rolled = S.add_rolling(s, strict=strict)
    # Going through 168 rows for every row is what made long series slow.
    assert "-168" not in rolled._jdf.queryExecution().optimizedPlan().toString()
    got = rolled.orderBy("time_bucket").collect()
    monkeypatch.setattr(S, "BLOCK", 1000)
    want = S.add_rolling(s, strict=strict).orderBy("time_bucket").collect()
    assert got[0].asDict().keys() == want[0].asDict().keys()
    for a, b in zip(got, want, strict=True):
        assert a[:3] == b[:3]
        assert [x is None for x in a] == [x is None for x in b]
        assert [x for x in a[3:] if x is not None] == pytest.approx([x for x in b[3:] if x is not None], rel=1e-9, abs=0)
    assert got[-2].roll_std_168 == 0


def test_distribution_summary(spark):
    d = A.distribution(_series(spark, [1, 2, 3, 4, 10])).first()
    assert d["n"] == 5 and d["mean"] == 4.0 and d["median"] == 3.0
    assert math.isclose(d["stddev"], 3.535534, rel_tol=1e-6)
    assert math.isclose(d["skewness"], 1.697056, rel_tol=1e-6)
    const = A.distribution(_series(spark, [2, 2, 2])).first()
    assert const["skewness"] == 0.0
    two = A.distribution(_series(spark, [1, 2])).first()
    assert two["skewness"] is None


def test_histogram_constant_and_max_bin(spark):
    h = A.histogram(_series(spark, [3, 3, 3])).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in h] == [(1, 3.0, 3.0, 3)]
    h = A.histogram(_series(spark, list(range(31))))
    assert h.count() == 30
    assert h.where("bin = 30").first()["count"] == 2


def test_time_series_folds(spark):
    f = S.time_series_folds(_series(spark, range(10)), 3)
    tests = {r["fold"]: sorted(x["_pos"] for x in f.where((F.col("fold") == r["fold"]) & (F.col("role") == "test")).collect())
             for r in f.select("fold").distinct().collect()}
    assert tests == {0: [4, 5], 1: [6, 7], 2: [8, 9]}
    train1 = sorted(r["_pos"] for r in f.where("fold = 1 AND role = 'train'").collect())
    assert train1 == list(range(6))
    assert S.time_series_folds(_series(spark, range(3)), 3).count() == 0


def test_holdout_scores(spark):
    pairs = spark.createDataFrame([("s", 1, 10.0, 12.0), ("s", 1, 20.0, 18.0), ("s", 1, 30.0, 33.0)],
                                  "sensor_id string, horizon int, actual double, predicted double")
    r = Ev.holdout_scores(pairs, ["sensor_id", "horizon"]).first()
    assert math.isclose(r["mae"], 2.333333, rel_tol=1e-6)
    assert math.isclose(r["maep"], 13.333333, rel_tol=1e-6)
    assert math.isclose(r["r2"], 0.915, rel_tol=1e-9)
    m = Ev.error_metrics(pairs, ["sensor_id"]).first()
    assert math.isclose(m["rmse"], 2.380476, rel_tol=1e-6)


def test_holdout_scores_guards(spark):
    one = spark.createDataFrame([("s", 1, 10.0, 12.0)], "sensor_id string, horizon int, actual double, predicted double")
    assert Ev.holdout_scores(one, ["sensor_id"]).first()["r2"] is None
    const_close = spark.createDataFrame([("s", 5.0, 5.0), ("s", 5.0, 5.0)], "sensor_id string, actual double, predicted double")
    assert Ev.holdout_scores(const_close, ["sensor_id"]).first()["r2"] == 1.0
    const_far = spark.createDataFrame([("s", 5.0, 5.0), ("s", 5.0, 6.0)], "sensor_id string, actual double, predicted double")
    assert Ev.holdout_scores(const_far, ["sensor_id"]).first()["r2"] is None


def test_lags_count_rows_not_hours(spark):
    rows = [("s", datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=h), float(i))
            for i, h in enumerate([0, 1, 5, 6])]
    s = spark.createDataFrame(rows, "sensor_id string, time_bucket timestamp, value double")
    assert _values(S.add_lags(s, lags=(1,)), "value_lag_1") == [None, 0.0, 1.0, 2.0]


def test_lead_targets_long(spark):
    out = S.lead_targets_long(_series(spark, [1, 2, 3]), 2).orderBy("time_bucket", "horizon").collect()
    assert [(r["horizon"], r["target"]) for r in out] == [(1, 2.0), (2, 3.0), (1, 3.0)]


def test_interval_and_aggregation_arguments():
    assert parse_interval("1h").micros == 3_600_000_000
    assert parse_interval("15m").micros == 900_000_000
    assert parse_interval("1M").months == 1
    assert parse_interval("2 weeks").micros == 14 * 86_400_000_000
    for bad in ("", "1", "h", "1x", "1h; drop table", "-1h", "0h", "1.5h"):
        with pytest.raises(ValueError):
            parse_interval(bad)
    assert check_aggregation("AVG") == "avg"
    with pytest.raises(ValueError):
        check_aggregation("median")


def test_weekly_buckets_start_on_monday(spark):
    rows = [(1, "s", 1.0, datetime(2024, 1, 3, 12, tzinfo=UTC)),   # a Wednesday
            (2, "s", 3.0, datetime(2024, 1, 7, 23, tzinfo=UTC)),   # the Sunday after
            (3, "s", 5.0, datetime(2024, 1, 8, 0, tzinfo=UTC))]    # next Monday
    m = spark.createDataFrame(rows, "id long, sensor_id string, value double, measurement_timestamp timestamp")
    b = A.bucket_aggregate(m, None, None, "1 week", "avg").orderBy("time_bucket").collect()
    assert [(r["time_bucket"], r["count"], r["aggregated_value"]) for r in b] == [
        (datetime(2024, 1, 1), 2, 2.0), (datetime(2024, 1, 8), 1, 5.0)]


def test_monthly_buckets(spark):
    rows = [(1, "s", 1.0, datetime(2024, 2, 29, 23, tzinfo=UTC)),
            (2, "s", 3.0, datetime(2024, 3, 1, 0, tzinfo=UTC))]
    m = spark.createDataFrame(rows, "id long, sensor_id string, value double, measurement_timestamp timestamp")
    b = A.bucket_aggregate(m, None, None, "1M", "sum").orderBy("time_bucket").collect()
    assert [r["time_bucket"] for r in b] == [datetime(2024, 2, 1), datetime(2024, 3, 1)]


def test_repeats_count_once_with_lowest_value(spark):
    t = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)
    rows = [(1, "s", 5.0, t), (2, "s", 3.0, t), (2, "s", 3.0, t), (3, "s", float("nan"), t),
            (4, "s", float("inf"), t), (5, "s", -999.0, datetime(2024, 1, 1, 0, 40, tzinfo=UTC))]
    m = spark.createDataFrame(rows, "id long, sensor_id string, value double, measurement_timestamp timestamp")
    h = R.bucket_stats(m).first()
    assert h["count"] == 2 and h["min"] == -999.0 and h["max"] == 3.0
