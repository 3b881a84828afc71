"""Station-local time, hourly weather rows and the sun's position, all as column expressions."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import ts_lit


def _one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def localize(local: Column, zone: Column, occurrence: Column) -> Column:
    """UTC instant of a local wall-clock time in an IANA zone.

    ``occurrence`` is 1 for the first appearance of the local time in a
    response and 2 for a repeat. In the repeated autumn hour the first
    occurrence takes the earlier instant and the second the later one. A local
    time inside the spring gap moves forward to the first valid instant (zone
    transitions end on a whole or half hour of local time).
    """
    u = F.to_utc_timestamp(local, zone)
    exists = F.from_utc_timestamp(u, zone) == local
    later = u + _one_hour()
    later_is_same_local = F.from_utc_timestamp(later, zone) == local
    return (F.when(~exists, F.to_utc_timestamp(F.date_trunc("hour", F.from_utc_timestamp(u, zone)), zone))
             .when((occurrence > 1) & later_is_same_local, later)
             .otherwise(u))


def localized_weather(slots: DataFrame, sites: DataFrame) -> DataFrame:
    """Weather slots of parsed responses with their UTC ``instant``.

    ``slots`` comes from :func:`sensorium.sources.payloads.scan_weather_documents`.
    The station's zone comes from ``sites``; slots of stations without a site
    are dropped.
    """
    s = slots.join(sites.select("box_id", "timezone"), "box_id")
    local = F.try_to_timestamp(F.col("local_text"), F.lit("yyyy-MM-dd'T'HH:mm"))
    occ = F.row_number().over(Window.partitionBy("fetch_id", "local_text").orderBy("position"))
    s = s.withColumn("_local", local).withColumn("_occ", occ)
    return s.withColumn("instant", localize(F.col("_local"), F.col("timezone"), F.col("_occ"))) \
            .drop("_local", "_occ")


WEATHER_COLUMNS = ["weather_humidity", "weather_cloud_cover", "weather_wind_speed",
                   "weather_radiation_ghi"]


def hourly_weather(localized: DataFrame) -> DataFrame:
    """One weather row per ``(box_id, time_bucket)``; the latest fetch wins for a shared hour."""
    w = localized.where(F.col("instant").isNotNull())
    best = (w.groupBy("box_id", F.col("instant").alias("time_bucket"))
            .agg(F.max_by(F.struct(*WEATHER_COLUMNS), F.struct("fetched_at", "fetch_id", "position"))
                 .alias("r")))
    return best.select("box_id", "time_bucket", *[F.col(f"r.{c}").alias(c) for c in WEATHER_COLUMNS])


def local_wall_clock(ts: Column, zone: Column) -> Column:
    """Wall-clock time of a UTC instant in a zone, daylight saving included."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


# ---------------------------------------------------------------- sun

def _rad(deg: Column) -> Column:
    return deg * F.lit(math.pi / 180.0)


def _deg(rad: Column) -> Column:
    return rad * F.lit(180.0 / math.pi)


def solar_position(ts: Column, lat: Column, lon: Column, pressure_hpa: float = 1013.25,
                   temperature_c: float = 12.0) -> tuple[Column, Column]:
    """Apparent solar elevation and azimuth in degrees (azimuth clockwise from north).

    Low-precision almanac formulas (Michalsky, Solar Energy 40(3), 1988) for
    the sun's ecliptic position and Greenwich sidereal time, with the
    refraction correction of Bennett as used by the NREL solar position
    algorithm (Reda and Andreas, Solar Energy 76(5), 2004). Accurate to a few
    hundredths of a degree for current dates.
    """
    # Days since the J2000.0 epoch (2000-01-01 12:00 UTC).
    n = F.unix_micros(ts).cast("double") / 86_400e6 - F.lit(10957.5)
    g = _rad(F.lit(357.528) + F.lit(0.9856003) * n)
    lam = _rad(F.lit(280.460) + F.lit(0.9856474) * n + F.lit(1.915) * F.sin(g)
               + F.lit(0.020) * F.sin(2 * g))
    eps = _rad(F.lit(23.439) - F.lit(4e-7) * n)
    dec = F.asin(F.sin(eps) * F.sin(lam))
    ra = F.atan2(F.cos(eps) * F.sin(lam), F.cos(lam))
    gmst = F.lit(280.46061837) + F.lit(360.98564736629) * n
    h = _rad(gmst + lon) - ra
    phi = _rad(lat)
    el = _deg(F.asin(F.sin(phi) * F.sin(dec) + F.cos(phi) * F.cos(dec) * F.cos(h)))
    az = F.lit(180.0) + _deg(F.atan2(F.sin(h), F.cos(h) * F.sin(phi) - F.tan(dec) * F.cos(phi)))
    refraction = (F.lit(pressure_hpa / 1010.0) * F.lit(283.0 / (273.0 + temperature_c)) * F.lit(1.02)
                  / (F.lit(60.0) * F.tan(_rad(el + F.lit(10.3) / (el + F.lit(5.11))))))
    apparent = F.when(el >= F.lit(-0.83337), el + refraction).otherwise(el)
    return apparent, F.pmod(az, F.lit(360.0))


def solar_features(sites: DataFrame, start: str | datetime, end: str | datetime,
                   key: str = "box_id") -> DataFrame:
    """Sine of the apparent elevation and sine/cosine of the azimuth per site and UTC hour.

    Hours are generated per site row (a generator, not a join).
    """
    hours = F.explode(F.sequence(ts_lit(start), ts_lit(end) - _one_hour(), _one_hour()))
    s = sites.select(key, "latitude", "longitude", hours.alias("time_bucket"))
    el, az = solar_position(F.col("time_bucket"), F.col("latitude"), F.col("longitude"))
    return s.select(key, "time_bucket", F.sin(_rad(el)).alias("solar_elevation"),
                    F.sin(_rad(az)).alias("solar_azimuth_sin"),
                    F.cos(_rad(az)).alias("solar_azimuth_cos"))


def solar_for_rows(df: DataFrame, time: str = "time_bucket") -> DataFrame:
    """Add the three solar columns to rows carrying ``latitude`` and ``longitude``."""
    el, az = solar_position(F.col(time), F.col("latitude"), F.col("longitude"))
    return df.select("*", F.sin(_rad(el)).alias("solar_elevation"),
                     F.sin(_rad(az)).alias("solar_azimuth_sin"),
                     F.cos(_rad(az)).alias("solar_azimuth_cos"))
