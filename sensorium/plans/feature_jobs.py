"""Feature jobs over the training series: lags, rolling windows, differences and targets.

The training series is every sensor's hourly means over the sixteen weeks
before the as-of time, empty hours absent. Offsets count rows, not hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timeutil import instant
from sensorium.operators import features as Fe
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.operators.joins import readings_in_windows
from sensorium.plans.common import AS_OF, tables

TRAINING_WEEKS = 16
SERVING_DAYS = 31


def training_series(spark: SparkSession, base: str, weeks: int = TRAINING_WEEKS) -> DataFrame:
    start = instant(AS_OF) - timedelta(weeks=weeks)
    return R.hourly_series(tables(spark, base).measurements, start, AS_OF).select(
        "sensor_id", "time_bucket", "value")


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Values 1, 2, 3 and 24 rows earlier for every hourly bucket."""
    return S.add_lags(training_series(spark, base))


def rolling_features(spark: SparkSession, base: str) -> DataFrame:
    """Means and deviations of the previous 3 to 168 rows, partial frames allowed."""
    return S.add_rolling(training_series(spark, base))


def rolling_features_strict(spark: SparkSession, base: str) -> DataFrame:
    """Means and deviations of exactly the previous n rows, NULL until the frame is full."""
    return S.add_rolling(training_series(spark, base), strict=True)


def diff_features(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the previous value and values 1, 3, 6, 12 and 24 rows before it."""
    return S.add_diffs(training_series(spark, base))


def lead_targets(spark: SparkSession, base: str, horizons: int = 48) -> DataFrame:
    """Training targets in long form: the values 1 to 48 rows later."""
    return S.lead_targets_long(training_series(spark, base), horizons)


def seasonal_naive(spark: SparkSession, base: str) -> DataFrame:
    """The naive forecast of every hourly bucket: the value 24 rows earlier."""
    return S.seasonal_naive(training_series(spark, base))


def cyclical_hour(spark: SparkSession, base: str) -> DataFrame:
    """Sine and cosine of the UTC hour of day of every hourly bucket."""
    return Fe.add_cyclical_hour(training_series(spark, base))


def complete_cases(spark: SparkSession, base: str) -> DataFrame:
    """Rows with all lag, rolling, difference and 48 target values present, with position."""
    c = Fe.complete_rows(training_series(spark, base))
    return c.where("complete").select("sensor_id", "time_bucket", "position")


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Complete rows split into training and the final 48-hour validation block."""
    c = Fe.complete_rows(training_series(spark, base)).where("complete")
    return Fe.holdout_roles(c).select("sensor_id", "time_bucket", "role")


def validation_actuals(spark: SparkSession, base: str) -> DataFrame:
    """Observed hourly values at the times of each sensor's validation rows."""
    s = training_series(spark, base)
    roles = Fe.holdout_roles(Fe.complete_rows(s).where("complete"))
    val = roles.where(F.col("role") == "validation").select("sensor_id", "time_bucket")
    return s.join(val, ["sensor_id", "time_bucket"], "left_semi")


def time_series_folds(spark: SparkSession, base: str, n_splits: int = 3) -> DataFrame:
    """Three expanding-window cross-validation folds of each sensor's hourly rows."""
    f = S.time_series_folds(training_series(spark, base), n_splits)
    return f.select("sensor_id", "fold", "time_bucket", "role")


def latest_feature_row(spark: SparkSession, base: str) -> DataFrame:
    """Newest hourly row of every sensor with its lag features: the next forecast origin."""
    start = instant(AS_OF) - timedelta(days=SERVING_DAYS)
    series = R.hourly_series(tables(spark, base).measurements, start, AS_OF).select(
        "sensor_id", "time_bucket", "value")
    lagged = S.add_lags(series)
    cols = ["time_bucket", "value", "value_lag_1", "value_lag_2", "value_lag_3", "value_lag_24"]
    newest = lagged.groupBy("sensor_id").agg(
        F.max_by(F.struct(*cols), F.col("time_bucket")).alias("r"))
    return newest.select("sensor_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def history_lookback(spark: SparkSession, base: str, days: int = 21) -> DataFrame:
    """Non-empty hourly buckets in the closed range ``[origin - 21 days, origin]`` per sensor.

    The origin is each sensor's latest forecast issue time. Readings join the
    per-sensor windows on ``(sensor_id, day)`` before the exact range test, so a
    busy sensor's readings spread over many join partitions; the origin's own
    hour is included.
    """
    t = tables(spark, base)
    origins = (t.forecast_log.groupBy("sensor_id").agg(F.max("issued_at").alias("origin"))
               .withColumn("_from", F.col("origin") - F.expr(f"INTERVAL {days} DAYS"))
               .withColumn("_to", F.date_trunc("hour", F.col("origin")) + F.expr("INTERVAL 1 HOUR")))
    r = readings_in_windows(t.measurements, origins, "_from", "_to")
    b = R.bucket_stats(r, R.HOUR, extra_keys={"origin": F.col("origin")}, prefiltered=True)
    lo = F.col("origin") - F.expr(f"INTERVAL {days} DAYS")
    return (b.where((F.col("time_bucket") >= lo) & (F.col("time_bucket") <= F.col("origin")))
             .select("sensor_id", "time_bucket", F.col("mean").alias("value"), "origin"))
