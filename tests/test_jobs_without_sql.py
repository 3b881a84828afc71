"""Jobs without a DuckDB statement, checked against brute force, round trips or each other."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from sensorium.plans import explore_jobs
from sensorium.plans.common import tables


def test_approximate_quartiles_are_within_one_percent_in_rank(spark, sf01):
    approx = explore_jobs.approx_seasonal_profile(spark, sf01).toPandas()
    series = explore_jobs._grouped(explore_jobs._year_series(spark, sf01)).toPandas()
    assert len(approx) > 0
    for r in approx.itertuples():
        vals = np.sort(series[(series.sensor_id == r.sensor_id) & (series.grp == r.grp)].value.to_numpy())
        n = len(vals)
        assert n == r.n
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = np.nonzero(vals == got)[0] + 1
            assert len(ranks) > 0
            exact = q * n
            assert np.min(np.abs(ranks - exact)) <= max(0.01 * n, 1.0), (r.sensor_id, r.grp, q)


def test_exploration_dashboard_agrees_with_the_single_jobs(spark, sf01):
    d = explore_jobs.exploration_dashboard(spark, sf01).toPandas().set_index("sensor_id")
    comp = explore_jobs.period_comparison(spark, sf01).toPandas().set_index("sensor_id")
    common = d.index.intersection(comp.index)
    assert len(common) > 0
    for s in common:
        assert d.loc[s, "cur_mean"] == comp.loc[s, "cur_mean"] or (
            math.isclose(d.loc[s, "cur_mean"], comp.loc[s, "cur_mean"], rel_tol=1e-9))
        assert sum(d.loc[s, "histogram_counts"]) == d.loc[s, "n"]


def test_exogenous_join_is_a_left_join_on_station_and_hour(spark, sf01):
    from sensorium.plans import feature_jobs, weather_jobs
    got = weather_jobs.exogenous_join(spark, sf01).toPandas()
    series = feature_jobs.training_series(spark, sf01).toPandas()
    sensors = tables(spark, sf01).sensors.select("sensor_id", "box_id").toPandas()
    weather = weather_jobs.weather_load(spark, sf01).toPandas()
    expect = series.merge(sensors, on="sensor_id", how="left").merge(
        weather, on=["box_id", "time_bucket"], how="left")
    assert len(got) == len(series) == len(expect)
    a = got.sort_values(["sensor_id", "time_bucket"]).reset_index(drop=True)
    b = expect.sort_values(["sensor_id", "time_bucket"]).reset_index(drop=True)
    for c in ["weather_humidity", "weather_cloud_cover", "weather_wind_speed", "weather_radiation_ghi"]:
        assert np.allclose(a[c].astype(float), b[c].astype(float), equal_nan=True)
    assert a["weather_humidity"].notna().any()


def test_local_time_matches_zoneinfo(spark, sf01):
    from zoneinfo import ZoneInfo
    from sensorium.plans import weather_jobs
    got = weather_jobs.to_local_time(spark, sf01).collect()
    t = tables(spark, sf01)
    zone = {r["sensor_id"]: r["timezone"] for r in
            t.sensors.join(t.sites, "box_id").select("sensor_id", "timezone").collect()}
    from datetime import timezone as tz
    for r in got[:5000]:
        z = zone.get(r["sensor_id"])
        if z is None:
            assert r["local_time"] is None
            continue
        expect = r["time_bucket"].replace(tzinfo=tz.utc).astimezone(ZoneInfo(z)).replace(tzinfo=None)
        assert r["local_time"] == expect
