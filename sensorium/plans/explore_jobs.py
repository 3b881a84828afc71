"""Exploration jobs over hourly mean series: comparison, trend, profiles, distribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timeutil import instant, ts_lit
from sensorium.operators import aggregates as A
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.plans.common import YEAR_END, YEAR_START, tables


def _year_series(spark: SparkSession, base: str) -> DataFrame:
    return R.hourly_series(tables(spark, base).measurements, YEAR_START, YEAR_END)


def _span_days() -> float:
    return (instant(YEAR_END) - instant(YEAR_START)).total_seconds() / 86400


def _trend_word(cur, prev):
    return (F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("string"))
             .when(cur > prev, "up").when(cur < prev, "down").otherwise("level"))


def compare_periods(measurements: DataFrame, start, end) -> DataFrame:
    """Max, min and mean of hourly means in ``[start, end)`` against the period before.

    The previous period is ``[start - 1 s - duration, start - 1 s)``; each period
    is bucketed on its own. Both periods come from one scan and one shuffle,
    tagged by a period column.
    """
    s, e = instant(start), instant(end)
    p_end = s - timedelta(seconds=1)
    p_start = p_end - (e - s)
    ts = F.col(R.TS)
    tag = (F.when((ts >= ts_lit(s)) & (ts < ts_lit(e)), "cur")
            .when((ts >= ts_lit(p_start)) & (ts < ts_lit(p_end)), "prev"))
    r = R.valid_readings(measurements, p_start, e)
    b = R.bucket_stats(r, R.HOUR, extra_keys={"period": tag}, prefiltered=True)
    cur, prev = F.col("period") == "cur", F.col("period") == "prev"
    g = b.groupBy("sensor_id").agg(
        F.max(F.when(cur, F.col("mean"))).alias("cur_max"),
        F.min(F.when(cur, F.col("mean"))).alias("cur_min"),
        F.avg(F.when(cur, F.col("mean"))).alias("cur_mean"),
        F.max(F.when(prev, F.col("mean"))).alias("prev_max"),
        F.min(F.when(prev, F.col("mean"))).alias("prev_min"),
        F.avg(F.when(prev, F.col("mean"))).alias("prev_mean"))
    return g.select("*", *[_trend_word(F.col(f"cur_{m}"), F.col(f"prev_{m}")).alias(f"{m}_trend")
                           for m in ("max", "min", "mean")])


def period_comparison(spark: SparkSession, base: str, start: str = "2024-12-25",
                      end: str = "2025-01-01") -> DataFrame:
    """Last week against the week before: max, min and mean of hourly means, with direction."""
    return compare_periods(tables(spark, base).measurements, start, end)


def trendline(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend of each sensor's hourly means against epoch seconds over the year."""
    return A.trend(_year_series(spark, base))


def _grouped(series: DataFrame) -> DataFrame:
    return series.withColumn("grp", A.seasonal_group(F.col("time_bucket"), _span_days()).cast("int"))


def seasonal_profile(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of hourly means per sensor and seasonal group (months here)."""
    return A.box_stats(_grouped(_year_series(spark, base))).select(
        "sensor_id", "grp", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def approx_seasonal_profile(spark: SparkSession, base: str,
                            relative_rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per sensor and month with bounded memory per group.

    ``percentile_approx`` keeps a sketch whose size depends only on the
    accuracy, so this scales to fleets whose groups are too large for exact
    quantiles; the rank error is at most ``relative_rank_error * n``.
    """
    accuracy = int(round(1 / relative_rank_error))
    g = _grouped(_year_series(spark, base))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (g.groupBy("sensor_id", "grp").agg(F.count("value").alias("n"), q.alias("_q"))
             .select("sensor_id", "grp", "n", F.col("_q")[0].alias("q1"),
                     F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def distribution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median, sample deviation and bias-adjusted skewness of hourly means per sensor."""
    return A.distribution(_year_series(spark, base))


def histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of each sensor's hourly means between its min and max."""
    return A.histogram(_year_series(spark, base), bins)


def rolling_anomalies(spark: SparkSession, base: str, window: int = 20) -> DataFrame:
    """Hourly means more than two centred rolling deviations from the rolling mean."""
    s = _year_series(spark, base)
    return S.rolling_anomalies(s, window).select("sensor_id", "time_bucket", "value",
                                                  "rolling_mean", "rolling_std")


def extremes(profile: DataFrame, key: str = "sensor_id", group: str = "grp",
             stat: str = "median") -> DataFrame:
    """Groups with the highest and lowest statistic per key; ties go to the smaller group."""
    hi = F.min_by(F.struct(F.col(group), F.col(stat)), F.struct(-F.col(stat), F.col(group)))
    lo = F.min_by(F.struct(F.col(group), F.col(stat)), F.struct(F.col(stat), F.col(group)))
    g = profile.where(F.col(stat).isNotNull()).groupBy(key).agg(hi.alias("_hi"), lo.alias("_lo"))
    return g.select(key, F.col(f"_hi.{group}").alias("high_grp"),
                    F.col(f"_hi.{stat}").alias("high_median"),
                    F.col(f"_lo.{group}").alias("low_grp"), F.col(f"_lo.{stat}").alias("low_median"))


def seasonal_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the seasonal groups with the highest and the lowest median."""
    g = _grouped(_year_series(spark, base))
    med = g.groupBy("sensor_id", "grp").agg(F.median("value").alias("median"))
    return extremes(med)


def week_overview(measurements: DataFrame, sensors: DataFrame, start, end,
                  window: int = 20) -> DataFrame:
    """One overview row per known sensor with readings in ``[start, end)``.

    Reading count, non-empty hours, mean now and in the period before, slope
    per hour and the number of rolling anomalies of the period's own series.
    """
    s, e = instant(start), instant(end)
    prev_s = s - (e - s)
    ts = F.col(R.TS)
    tag = (F.when((ts >= ts_lit(s)) & (ts < ts_lit(e)), "now")
            .when((ts >= ts_lit(prev_s)) & (ts < ts_lit(s)), "before"))
    r = R.valid_readings(measurements, prev_s, e)
    b = R.bucket_stats(r, R.HOUR, extra_keys={"period": tag}, prefiltered=True)
    now = b.where(F.col("period") == "now").select("sensor_id", "time_bucket",
                                                   F.col("mean").alias("value"), "count")
    flagged = S.rolling_anomalies(now, window, flag_only=False)
    x = F.unix_micros(F.col("time_bucket")).cast("double") / 3.6e9
    per_now = flagged.groupBy("sensor_id").agg(
        F.sum("count").alias("reading_count"), F.count(F.lit(1)).alias("hours"),
        F.avg("value").alias("mean_now"), F.regr_slope(F.col("value"), x).alias("_slope"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"))
    before = (b.where(F.col("period") == "before").groupBy("sensor_id")
               .agg(F.avg("mean").alias("mean_before")))
    out = (per_now.join(sensors.select("sensor_id", "unit"), "sensor_id")
                  .join(before, "sensor_id", "left"))
    return out.select("sensor_id", "unit", F.col("reading_count").cast("long").alias("reading_count"),
                      "hours", "mean_now", "mean_before",
                      F.when(F.col("hours") >= 2, F.col("_slope")).alias("slope"),
                      F.col("anomalies").cast("long").alias("anomalies"))


def sensor_week_overview(spark: SparkSession, base: str) -> DataFrame:
    """Overview of the last week per sensor: readings, trend, anomalies, change vs the week before."""
    t = tables(spark, base)
    return week_overview(t.measurements, t.sensors, "2024-12-25", "2025-01-01")


def exploration_dashboard(spark: SparkSession, base: str, start: str = "2024-12-25",
                          end: str = "2025-01-01", interval: str = "1h",
                          smoothing: int = 1, anomaly_window: int = 20) -> DataFrame:
    """The exploration page for a period, one row per sensor with data in it.

    Combines the comparison with the previous period, the trend line, the
    distribution, the seasonal extremes (grouping chosen from the span), the
    number of rolling anomalies and a 30-bin histogram as an array of counts.
    Everything is computed from the period's bucketed and smoothed series.
    """
    from sensorium.functions.timeutil import parse_interval
    t = tables(spark, base)
    width = parse_interval(interval, short_units="smhdw")
    b = R.bucket_stats(t.measurements, width, start, end)
    series = S.smooth_centered(b, smoothing, value="mean", out="value").select(
        "sensor_id", "time_bucket", "value")
    span = (instant(end) - instant(start)).total_seconds() / 86400
    comp = compare_periods(t.measurements, start, end)
    trend = A.trend(series).select("sensor_id", "slope", "intercept")
    dist = A.distribution(series)
    grouped = series.withColumn("grp", A.seasonal_group(F.col("time_bucket"), span).cast("int"))
    ext = extremes(grouped.groupBy("sensor_id", "grp").agg(F.median("value").alias("median")))
    anomalies = (S.rolling_anomalies(series, anomaly_window, flag_only=False)
                 .groupBy("sensor_id").agg(F.count_if("is_anomaly").cast("long").alias("anomalies")))
    hist = (A.histogram(series).groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list(F.struct("bin", "count"))).alias("_h"))
            .select("sensor_id", F.col("_h.count").alias("histogram_counts")))
    out = (dist.join(trend, "sensor_id").join(comp, "sensor_id", "left")
               .join(ext, "sensor_id", "left").join(anomalies, "sensor_id", "left")
               .join(hist, "sensor_id", "left")
               .join(t.sensors.select("sensor_id", "unit"), "sensor_id", "left"))
    return out
