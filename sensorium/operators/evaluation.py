"""Forecast evaluation: pairing forecasts with actuals, error metrics and skill scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators import readings as R

TS = R.TS


def target_time(issued_at: Column, horizon: Column) -> Column:
    """The instant a forecast for ``horizon`` hours after ``issued_at`` is about."""
    return F.timestamp_add("HOUR", horizon, issued_at)


def hourly_means_at(measurements: DataFrame, keys: DataFrame) -> DataFrame:
    """Hourly means of valid readings only for the ``(sensor_id, time_bucket)`` pairs in ``keys``.

    Readings are reduced to the wanted hours with a semi join before they are
    deduplicated and averaged, so only the hours a caller asks about are
    aggregated. Returns ``(sensor_id, time_bucket, value, count)``.
    """
    wanted = keys.select("sensor_id", "time_bucket").distinct()
    hour = F.col("time_bucket")
    r = (R.between_extremes(R.valid_readings(measurements), keys, hour, hour + F.expr("INTERVAL 1 HOUR"))
         .withColumn("time_bucket", F.date_trunc("hour", F.col(TS)))
         .join(wanted, ["sensor_id", "time_bucket"], "left_semi")
         .drop("time_bucket"))
    b = R.bucket_stats(r, R.HOUR, prefiltered=True)
    return b.select("sensor_id", "time_bucket", F.col("mean").alias("value"), "count")


def forecast_pairs(forecasts: DataFrame, measurements: DataFrame,
                   max_horizon: int | None = None) -> DataFrame:
    """Every forecast value with the observed hourly mean at its target time.

    Keeps rows with a non-NULL prediction and an observed hour; a forecast
    issued twice gives separate pairs.
    """
    f = forecasts.where(F.col("predicted_value").isNotNull())
    if max_horizon is not None:
        f = f.where(F.col("horizon_hours").between(1, max_horizon))
    f = f.withColumn("target_time", target_time(F.col("issued_at"), F.col("horizon_hours")))
    actual = hourly_means_at(measurements, f.select("sensor_id",
                                                    F.col("target_time").alias("time_bucket")))
    return (f.join(actual.withColumnRenamed("time_bucket", "target_time"),
                   ["sensor_id", "target_time"])
             .select("forecast_id", "sensor_id", "issued_at", "horizon_hours", "target_time",
                     F.col("predicted_value").alias("predicted"), F.col("value").alias("actual")))


def error_metrics(pairs: DataFrame, keys: list[str], y: str = "actual", p: str = "predicted",
                  prefix: str = "") -> DataFrame:
    """n, MAE, RMSE and R squared (NULL when the actuals do not vary) per key."""
    e = F.col(y) - F.col(p)
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"), F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y)).alias("_var"))
    sst = F.col("_var") * F.col("n")
    r2 = F.when(sst > 0, 1 - F.col("_sse") / sst)
    return g.withColumn(f"{prefix}r2", r2).drop("_sse", "_var")


def holdout_scores(pairs: DataFrame, keys: list[str], y: str = "actual",
                   p: str = "predicted") -> DataFrame:
    """n, MAE, MAEP and R squared with the guards of a validation report.

    MAEP is ``100 * mean |(y - p) / (y + 1e-8)|``. R squared is NULL for a
    single pair; for constant actuals it is 1 when every prediction is close
    (``|y - p| <= 1e-8 + 1e-5 |p|``) and NULL otherwise.
    """
    yc, pc = F.col(y), F.col(p)
    e = yc - pc
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        (100 * F.avg(F.abs(e / (yc + F.lit(1e-8))))).alias("maep"),
        F.sum(e * e).alias("_sse"), F.var_pop(yc).alias("_var"),
        F.min(yc).alias("_ymin"), F.max(yc).alias("_ymax"),
        F.bool_and(F.abs(e) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(pc)).alias("_close"))
    const = F.col("_ymin") == F.col("_ymax")
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
           .when(const, F.when(F.col("_close"), F.lit(1.0)))
           .otherwise(1 - F.col("_sse") / (F.col("_var") * F.col("n"))))
    return g.withColumn("r2", r2).drop("_sse", "_var", "_ymin", "_ymax", "_close")


def skill(ml: Column, naive: Column) -> tuple[Column, Column, Column]:
    """Improvement in percent, skill score and a better/worse/equal word."""
    ok = ml.isNotNull() & naive.isNotNull() & (naive != 0)
    improvement = F.when(ok, 100 * (naive - ml) / F.abs(naive))
    score = F.when(ok, 1 - ml / naive)
    word = (F.when(ml.isNull() | naive.isNull(), F.lit(None).cast("string"))
             .when(ml < naive, "better").when(ml > naive, "worse").otherwise("equal"))
    return improvement, score, word


def newest_forecast(forecasts: DataFrame) -> DataFrame:
    """Rows of each sensor's newest forecast: latest issue time, then the larger forecast id."""
    heads = (forecasts.groupBy("sensor_id")
             .agg(F.max_by("forecast_id", F.struct("issued_at", "forecast_id")).alias("forecast_id")))
    return forecasts.join(heads, ["sensor_id", "forecast_id"], "left_semi")
