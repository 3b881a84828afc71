"""Weather, station-local time and solar position jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import series as S
from sensorium.operators import weather as Wt
from sensorium.plans.common import YEAR_END, YEAR_START, tables
from sensorium.plans.feature_jobs import training_series
from sensorium.sources import payloads as P
from sensorium.sources import sinks


def weather_table(t) -> DataFrame:
    """Hourly weather per station and UTC hour from the landed responses."""
    slots = P.scan_weather_documents(t.weather_payloads)
    return Wt.hourly_weather(Wt.localized_weather(slots, t.sites))


def weather_load(spark: SparkSession, base: str) -> DataFrame:
    """One weather row per station and UTC hour; the latest response wins a shared hour."""
    return weather_table(tables(spark, base))


def localize_wall_clock(spark: SparkSession, base: str) -> DataFrame:
    """Local wall-clock hours of weather responses converted to UTC instants."""
    t = tables(spark, base)
    slots = Wt.localized_weather(P.scan_weather_documents(t.weather_payloads), t.sites)
    return slots.select("fetch_id", "position", "local_text", "instant")


def solar_features(spark: SparkSession, base: str) -> DataFrame:
    """Sun elevation (sine) and azimuth (sine, cosine) for every site and hour of the year."""
    return Wt.solar_features(tables(spark, base).sites, YEAR_START, YEAR_END)


def to_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Wall-clock time at the station's site for every hourly bucket of every sensor."""
    t = tables(spark, base)
    s = training_series(spark, base)
    zones = t.sensors.select("sensor_id", "box_id").join(t.sites.select("box_id", "timezone"),
                                                         "box_id")
    j = s.join(zones, "sensor_id", "left")
    return j.select("sensor_id", "time_bucket", "value",
                    Wt.local_wall_clock(F.col("time_bucket"), F.col("timezone")).alias("local_time"))


def with_weather(series: DataFrame, t) -> DataFrame:
    """Left join of a sensor series with its station's hourly weather on the exact hour."""
    boxes = t.sensors.select("sensor_id", "box_id")
    return (series.join(boxes, "sensor_id", "left")
                  .join(weather_table(t), ["box_id", "time_bucket"], "left"))


def exogenous_join(spark: SparkSession, base: str) -> DataFrame:
    """Station weather attached to every hourly bucket, buckets without weather kept."""
    t = tables(spark, base)
    j = with_weather(training_series(spark, base), t)
    return j.select("sensor_id", "time_bucket", "value", *Wt.WEATHER_COLUMNS)


def exogenous_lags(spark: SparkSession, base: str) -> DataFrame:
    """Irradiance and cloud cover of the rows 1, 2, 3 and 24 rows earlier."""
    t = tables(spark, base)
    j = with_weather(training_series(spark, base), t)
    j = S.add_lags(j, value="weather_radiation_ghi", prefix="ghi")
    j = S.add_lags(j, value="weather_cloud_cover", prefix="cloud")
    lags = [f"{p}_lag_{k}" for p in ("ghi", "cloud") for k in (1, 2, 3, 24)]
    return j.select("sensor_id", "time_bucket", "value", *lags)


def run_weather_load(spark: SparkSession, base: str, out: str) -> str:
    """Write the hourly weather table keyed by station and hour, partitioned by UTC date.

    Failed or unparsable responses are skipped; a new snapshot is written under ``out``.
    """
    w = weather_table(tables(spark, base)).withColumn("date", F.to_date("time_bucket"))
    path = sinks.snapshot_path(out)
    w.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)
    return path
