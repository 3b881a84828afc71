"""Climate of outdoor thermometers: local calendar days, and comparison with nearby stations."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators import readings as R

EARTH_RADIUS_KM = 6371.0
CELSIUS = ("°C", "℃", "C")
ERROR_VALUE = -999.0
WEEK_SECONDS = 7 * 86400
REGION = 4


def thermometers(sensors: DataFrame, stations: DataFrame, sites: DataFrame) -> DataFrame:
    """Sensors in degrees Celsius with a site whose station is not stored as indoor.

    Returns sensor_id, box_id, latitude, longitude and timezone.
    """
    unit = F.regexp_replace("unit", r"(?U)^\s+|\s+$", "")
    indoor = stations.where("exposure = 'indoor'").select("box_id")
    return (sensors.where(unit.isin(*CELSIUS)).select("sensor_id", "box_id")
            .join(indoor, "box_id", "left_anti")
            .join(sites.select("box_id", "latitude", "longitude", "timezone"), "box_id"))


def temperatures(measurements: DataFrame) -> DataFrame:
    """Valid readings other than the error value."""
    return R.valid_readings(measurements).where(F.col("value") != ERROR_VALUE)


def local_months(measurements: DataFrame, places: DataFrame) -> DataFrame:
    """Climate figures of each thermometer and month, by calendar days of its own time zone.

    A local day lasts from midnight to midnight there, so it has 23 or 25 hours when the
    clocks change. ``places`` comes from :func:`thermometers`.
    """
    local = F.to_date(F.from_utc_timestamp(F.col(R.TS), F.col("timezone")))
    readings = (temperatures(measurements).groupBy("sensor_id", R.TS).agg(F.min("value").alias("value"))
                .join(places.select("sensor_id", "timezone"), "sensor_id"))
    days = (readings.groupBy("sensor_id", local.alias("day"))
            .agg(F.avg("value").alias("mean"), F.min("value").alias("low"), F.max("value").alias("high")))
    return days.groupBy("sensor_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("mean").alias("mean_value"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        F.count_if(F.col("low") < 0).alias("frost_days"), F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") >= 25).alias("summer_days"), F.count_if(F.col("high") >= 30).alias("hot_days"))


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Haversine distance of two places given in degrees."""
    lat, other = F.radians(latitude), F.radians(other_latitude)
    half = (F.pow(F.sin((other - lat) / 2), 2)
            + F.cos(lat) * F.cos(other) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearby_places(places: DataFrame, within_km: float) -> DataFrame:
    """Pairs of different places at most ``within_km`` apart: box_id, neighbour and distance_km.

    Places are points in space, sorted into cubes as wide as the distance. Since the straight
    line is never longer than the great circle, all neighbours lie in the same or a touching
    cube, near the poles and the date line too. Only such pairs are joined and measured.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cell = [F.floor(p * EARTH_RADIUS_KM / within_km) for p in point]
    known = places.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("box_id", "latitude", "longitude").distinct()
    here = known.withColumn("cell", F.array(*cell))
    around = F.array(*[F.array(*[c + F.lit(d) for c, d in zip(cell, step)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    there = known.select(F.col("box_id").alias("neighbour"), F.col("latitude").alias("other_latitude"),
                         F.col("longitude").alias("other_longitude"), F.explode(around).alias("cell"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    return (here.join(there, "cell").where("box_id <> neighbour").withColumn("distance_km", distance)
            .where(F.col("distance_km") <= within_km).select("box_id", "neighbour", "distance_km"))


def _weeks_with_neighbours(hourly: DataFrame, places: DataFrame, within_km: float) -> DataFrame:
    """The hourly values as one row per thermometer, week and region in which they are needed.

    Stations are sorted into regions a few times as wide as the distance. A region gets its own
    thermometers, with the stations near them, and those of other regions that are near one of its own.
    """
    width = F.lit(REGION * within_km)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cube = [F.floor(p * EARTH_RADIUS_KM / width) for p in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    regions = places.groupBy("box_id").agg(F.min(F.array(*cube)).alias("region"))
    near = nearby_places(places, within_km).join(regions, "box_id")
    own = near.groupBy("region", "box_id").agg(F.collect_set(F.xxhash64("neighbour")).alias("neighbours"))
    others = near.select("region", F.col("neighbour").alias("box_id")).distinct()
    members = others.join(own, ["region", "box_id"], "full")
    hour = F.col("time_bucket").cast("long")
    weeks = (hourly.groupBy("sensor_id", F.floor(hour / WEEK_SECONDS).alias("week"))
             .agg(F.collect_list(F.struct(hour.alias("hour"), F.col("mean").alias("value"))).alias("series")))
    return (weeks.join(places.select("sensor_id", "box_id"), "sensor_id").join(members, "box_id")
            .select("region", "week", "sensor_id", F.xxhash64("box_id").alias("box"), "neighbours", "series"))


def _medians_of_others(rows: pa.Table) -> pa.Table:
    """Each hourly value of a region's thermometers in a week, with the median of the stations near it."""
    series = rows["series"].combine_chunks()
    row = np.repeat(np.arange(len(rows)), series.value_lengths().to_numpy())
    hour, value = (column.to_numpy() for column in series.flatten().flatten())
    hours, at = np.unique(hour, return_inverse=True)
    box = rows["box"].to_numpy()
    boxes, number = np.unique(box, return_inverse=True)
    order = np.lexsort((value, at))
    ordered_at, ordered_value, ordered_box = at[order], value[order], number[row[order]]
    others, known = np.zeros(len(value)), np.zeros(len(value), bool)
    neighbours = rows["neighbours"].combine_chunks()
    own = np.flatnonzero(neighbours.is_valid().to_numpy(zero_copy_only=False))
    ends = np.searchsorted(row, np.arange(len(rows) + 1))
    medians: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in own:
        if box[i] not in medians:
            near = np.isin(boxes, neighbours[i].values.to_numpy())
            found = np.flatnonzero(near[ordered_box])
            n = np.bincount(ordered_at[found], minlength=len(hours))
            first, some = np.cumsum(n) - n, n > 0
            middle = np.zeros(len(hours))
            for half in ((n - 1) // 2, n // 2):
                middle[some] += 0.5 * ordered_value[found[(first + half)[some]]]
            medians[box[i]] = middle, some
        mine = slice(ends[i], ends[i + 1])
        others[mine], known[mine] = (m[at[mine]] for m in medians[box[i]])
    return pa.table({"sensor_id": rows["sensor_id"].take(pa.array(row[known])), "hour": hour[known],
                     "value": value[known], "others": others[known]})


def neighbour_differences(measurements: DataFrame, places: DataFrame, within_km: float) -> DataFrame:
    """Each thermometer's hourly value less the median of all thermometers at nearby stations.

    Returns sensor_id, time_bucket, value, others and difference for the hours in which a
    neighbour has a value too. Hourly values meet by region and week, so they are not copied
    for every pair of stations; the median is taken once for each station and hour.
    """
    readings = temperatures(measurements).join(places.select("sensor_id"), "sensor_id", "left_semi")
    rows = _weeks_with_neighbours(R.bucket_stats(readings, prefiltered=True), places, within_km)
    return (rows.groupBy("region", "week")
            .applyInArrow(_medians_of_others, "sensor_id string, hour long, value double, others double")
            .select("sensor_id", F.timestamp_seconds("hour").alias("time_bucket"), "value", "others",
                    (F.col("value") - F.col("others")).alias("difference")))


def monthly_bias(differences: DataFrame) -> DataFrame:
    """Mean difference and median absolute difference of each thermometer and UTC month."""
    month = F.to_date(F.date_trunc("month", "time_bucket"))
    return differences.groupBy("sensor_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("difference").alias("bias"), F.median(F.abs("difference")).alias("spread"))
