"""Aggregates over readings and over bucketed series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import parse_interval
from sensorium.operators import readings as R

AGGREGATIONS = ("avg", "min", "max", "count", "sum")


def check_aggregation(aggregation: str) -> str:
    """Validate an aggregation name (case-insensitive): avg, min, max, count or sum."""
    if not isinstance(aggregation, str) or aggregation.strip().lower() not in AGGREGATIONS:
        raise ValueError(f"unsupported aggregation {aggregation!r}; use one of {AGGREGATIONS}")
    return aggregation.strip().lower()


def bucket_aggregate(measurements: DataFrame, start, end, interval: str,
                     aggregation: str) -> DataFrame:
    """Tumbling buckets of any width over valid readings in ``[start, end)``.

    Returns ``(sensor_id, time_bucket, count, aggregated_value)``; edge buckets
    may be partial. Fixed widths are aligned to Monday 2000-01-03 00:00 UTC,
    calendar months to January 2000.
    """
    agg = check_aggregation(aggregation)
    width = parse_interval(interval)
    b = R.bucket_stats(measurements, width, start, end)
    col = {"avg": "mean", "min": "min", "max": "max", "count": "count", "sum": "sum"}[agg]
    value = F.col(col).cast("double")
    return b.select("sensor_id", "time_bucket", "count", value.alias("aggregated_value"))


def range_statistics(measurements: DataFrame, sensors: DataFrame, start, end) -> DataFrame:
    """Per known sensor: count, mean, min, max and sample deviation of valid readings.

    A sensor without readings in the range keeps a row with count 0 and NULL
    statistics. Reading copies collapse in a map-side pre-aggregate and the
    per-sensor statistics are combined from partial aggregates, so no task
    ever holds all readings of one sensor.
    """
    d = R.dedup_readings(measurements, start, end)
    per_sensor = d.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_samp("value").alias("stddev"))
    known = sensors.select("sensor_id").distinct()
    return (known.join(per_sensor, "sensor_id", "left")
                 .select("sensor_id", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                         "mean", "min", "max", "stddev"))


def rollup(partials: DataFrame, bucket, name: str = "bucket") -> DataFrame:
    """Coarsen hourly partials ``(sensor_id, time_bucket, count, sum, min, max)``.

    Means are always sum over count of the underlying readings, never a mean
    of finer means.
    """
    return (partials.withColumn(name, bucket(F.col("time_bucket")))
                    .groupBy(name, "sensor_id")
                    .agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"),
                         F.min("min").alias("min"), F.max("max").alias("max")))


def distribution(series: DataFrame, value: str = "value", key: str = "sensor_id") -> DataFrame:
    """n, mean, median, sample deviation and bias-adjusted skewness per series.

    Skewness is ``g1 * sqrt(n (n - 1)) / (n - 2)`` with ``g1`` from population
    moments; NULL below three values and 0 for a constant series.
    """
    g = series.groupBy(key).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.median(value).alias("median"), F.stddev_samp(value).alias("stddev"),
        F.skewness(value).alias("_g1"), F.stddev_pop(value).alias("_sp"))
    n = F.col("n").cast("double")
    adj = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
             .when(F.col("_sp") == 0, F.lit(0.0)).otherwise(adj))
    return g.select(key, "n", "mean", "median", "stddev", skew.alias("skewness"))


def histogram(series: DataFrame, bins: int = 30, value: str = "value",
              key: str = "sensor_id") -> DataFrame:
    """Equal-width histogram between each series' min and max, all bins present.

    The maximum falls into the last bin. A constant series gives one bin with
    ``lower = upper = min``. Bounds come from window aggregates and counts
    from one grouping on the same key, so the series is shuffled once; each
    series' counts are gathered into a map of at most ``bins`` entries.
    """
    w = Window.partitionBy(key)
    v = F.col(value)
    d = series.where(v.isNotNull()).select(key, value, F.min(v).over(w).alias("lo"),
                                           F.max(v).over(w).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    # Division can round across an edge, so the bin is checked against the edges reported.
    guess = F.floor((v - F.col("lo")) / width).cast("int") + 1
    exact = (guess - (v < F.col("lo") + (guess - 1) * width).cast("int")
             + (v >= F.col("lo") + guess * width).cast("int"))
    b = F.when(F.col("hi") > F.col("lo"), F.least(exact, F.lit(bins))).otherwise(1)
    counts = d.groupBy(key, "lo", "hi", b.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    per = counts.groupBy(key, "lo", "hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "cnt"))).alias("_m"))
    n_bins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    e = per.select(key, "lo", "hi", "_m", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    bw = (F.col("hi") - F.col("lo")) / bins
    const = F.col("hi") == F.col("lo")
    return e.select(key, F.col("bin").cast("int").alias("bin"),
                    F.when(const, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * bw).alias("lower"),
                    F.when(const, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * bw).alias("upper"),
                    F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("long").alias("count"))


def seasonal_group(ts_col, span_days: float):
    """The seasonal grouping of the exploration page for a requested span.

    Up to 14 days: hour of day; up to 90 days: weekday (Monday 0); otherwise
    month (1-12). All in UTC.
    """
    if span_days <= 14:
        return F.hour(ts_col)
    if span_days <= 90:
        return F.weekday(ts_col)
    return F.month(ts_col)


def box_stats(series: DataFrame, group: str = "grp", value: str = "value",
              key: str = "sensor_id") -> DataFrame:
    """Box-plot statistics per ``(key, group)``: quartiles by linear interpolation and whiskers.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles. The
    quartiles are computed as window aggregates so the whiskers need no join.
    """
    pw = Window.partitionBy(key, group)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(pw)
    d = series.select(key, group, value, q.alias("_q"))
    d = d.select("*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    return d.groupBy(key, group).agg(
        F.count(value).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).alias("whisker_high"))


def trend(series: DataFrame, value: str = "value", time: str = "time_bucket",
          key: str = "sensor_id", per: float = 1.0) -> DataFrame:
    """Least-squares line of value on time (epoch seconds divided by ``per``).

    Returns n, slope and intercept; NULL slope and intercept below two points.
    """
    x = F.unix_micros(F.col(time)).cast("double") / (1e6 * per)
    y = F.col(value)
    g = series.groupBy(key).agg(F.count(y).alias("n"), F.regr_slope(y, x).alias("slope"),
                                F.regr_intercept(y, x).alias("intercept"))
    ok = F.col("n") >= 2
    return g.select(key, "n", F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"))
