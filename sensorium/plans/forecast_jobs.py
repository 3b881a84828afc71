"""Forecast evaluation and model registry jobs.

They read the issued forecasts (``forecast_log``), the model registry and the
training results, and compare forecasts with observed hourly means.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import instant, ts_lit
from sensorium.operators import evaluation as Ev
from sensorium.operators import readings as R
from sensorium.operators import series as S
from sensorium.operators.joins import readings_in_windows
from sensorium.operators.registry import registry_status as registry_status_op
from sensorium.operators.registry import training_summary, upsert_registry
from sensorium.plans.common import AS_OF, tables
from sensorium.sources import sinks

REGISTRY_COLUMNS = ["sensor_id", "forecast_horizon_hours", "model_name", "model_path", "version_id",
                    "last_trained_at", "training_duration_seconds", "val_mae", "val_rmse",
                    "val_mape", "val_r2"]
BACKTEST_DAYS = 31
WINDOW_DAYS = 30


def validation_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every issued forecast value matched with the observed hourly mean at its target time."""
    t = tables(spark, base)
    return Ev.forecast_pairs(t.forecast_log, t.measurements)


def _horizon_grid(forecasts: DataFrame, max_horizon: int = 24) -> DataFrame:
    return forecasts.select("sensor_id").distinct().select(
        "sensor_id", F.explode(F.sequence(F.lit(1), F.lit(max_horizon))).alias("horizon"))


def holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE, R squared and MAEP of issued forecasts per sensor and horizon 1-24."""
    t = tables(spark, base)
    pairs = Ev.forecast_pairs(t.forecast_log, t.measurements, max_horizon=24).withColumnRenamed(
        "horizon_hours", "horizon")
    scores = Ev.holdout_scores(pairs, ["sensor_id", "horizon"])
    return (_horizon_grid(t.forecast_log).join(scores, ["sensor_id", "horizon"], "left")
            .select("sensor_id", F.col("horizon").cast("int").alias("horizon"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "maep", "r2"))


def backtest_rows(t, days: int = BACKTEST_DAYS, max_horizon: int = 24) -> DataFrame:
    """Observed hourly means of the last ``days`` days with forecasts and the naive forecast.

    The naive value is the hourly mean 24 rows earlier in the sensor's full
    hourly series; the forecast for horizon ``h`` is the mean prediction of
    forecasts issued ``h`` hours before the hour.
    """
    fl = t.forecast_log
    sensors = fl.select("sensor_id").distinct()
    hourly = R.hourly_series(t.measurements.join(sensors, "sensor_id", "left_semi"), end=AS_OF)
    start = instant(AS_OF) - timedelta(days=days)
    actual = (S.seasonal_naive(hourly, 24, out="naive")
              .where(F.col("time_bucket") >= ts_lit(start))
              .select("sensor_id", "time_bucket", F.col("value").alias("actual"), "naive"))
    pred = (fl.where(F.col("horizon_hours").between(1, max_horizon))
              .withColumn("time_bucket", Ev.target_time(F.col("issued_at"), F.col("horizon_hours")))
              .groupBy("sensor_id", F.col("horizon_hours").alias("horizon"), "time_bucket")
              .agg(F.avg("predicted_value").alias("predicted")))
    grid = actual.select("*", F.explode(F.sequence(F.lit(1), F.lit(max_horizon))).alias("horizon"))
    return (grid.join(pred, ["sensor_id", "horizon", "time_bucket"], "left")
                .select("sensor_id", F.col("horizon").cast("int").alias("horizon"), "time_bucket",
                        "actual", "predicted", "naive"))


def backtest_align(spark: SparkSession, base: str) -> DataFrame:
    """Last 31 days of observed hourly means next to each horizon's forecasts and the naive value."""
    return backtest_rows(tables(spark, base))


def backtest_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE and MAE of forecasts and of the naive forecast, and the model's R squared."""
    rows = backtest_rows(tables(spark, base)).na.drop(subset=["actual", "predicted", "naive"])
    keys = ["sensor_id", "horizon"]
    model = Ev.error_metrics(rows, keys, "actual", "predicted", prefix="model_")
    naive = Ev.error_metrics(rows, keys, "actual", "naive", prefix="naive_").drop("n", "naive_r2")
    return (model.join(naive, keys)
                 .select("sensor_id", "horizon", "n", "model_rmse", "model_mae", "naive_rmse",
                         "naive_mae", "model_r2"))


def model_windows(registry: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    return (registry.where(F.col("last_trained_at").isNotNull())
            .select("sensor_id", F.col("last_trained_at").alias("window_end")).distinct()
            .withColumn("window_start", F.col("window_end") - F.expr(f"INTERVAL {days} DAYS")))


def window_hourly(t, days: int = WINDOW_DAYS) -> DataFrame:
    """Hourly means of each registered model's sensor in the days before its training time."""
    w = model_windows(t.model_registry, days)
    r = readings_in_windows(t.measurements, w, "window_start", "window_end")
    b = R.bucket_stats(r, R.HOUR, extra_keys={"window_end": F.col("window_end")},
                       prefiltered=True)
    return b.select("sensor_id", "window_end", "time_bucket", F.col("mean").alias("value"),
                    "count")


def model_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of each registered model's sensor in the 30 days before it was trained."""
    return window_hourly(tables(spark, base))


def naive_window_scores(t) -> DataFrame:
    """Naive-forecast RMSE and MAE per model window, first 24 rows of each window dropped."""
    h = window_hourly(t)
    h = S.seasonal_naive(h, 24, out="naive", key=["sensor_id", "window_end"])
    e = F.col("value") - F.col("naive")
    return (h.where(F.col("naive").isNotNull()).groupBy("sensor_id", "window_end")
             .agg(F.sqrt(F.avg(e * e)).alias("naive_val_rmse"),
                  F.avg(F.abs(e)).alias("naive_val_mae")))


def naive_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Naive-forecast baseline of every registry row over its 30-day window."""
    t = tables(spark, base)
    reg = t.model_registry.select("sensor_id", "forecast_horizon_hours",
                                  F.col("last_trained_at").alias("window_end"))
    return (reg.join(naive_window_scores(t), ["sensor_id", "window_end"], "left")
               .select("sensor_id", "forecast_horizon_hours", "naive_val_rmse", "naive_val_mae"))


def model_overview(spark: SparkSession, base: str) -> DataFrame:
    """Registered models up to 24 hours ahead with metrics, naive baseline and skill."""
    t = tables(spark, base)
    reg = (t.model_registry.where(F.col("forecast_horizon_hours") <= 24)
           .withColumn("window_end", F.col("last_trained_at")))
    j = reg.join(naive_window_scores(t), ["sensor_id", "window_end"], "left")
    cols = []
    for m in ("rmse", "mae"):
        imp, sk, word = Ev.skill(F.col(f"val_{m}"), F.col(f"naive_val_{m}"))
        cols += [imp.alias(f"improvement_{m}"), sk.alias(f"skill_{m}"), word.alias(f"better_{m}")]
    return j.select("sensor_id", "forecast_horizon_hours", "version_id", "val_rmse", "val_mae",
                    "naive_val_rmse", "naive_val_mae", *cols)


def registry_status(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: number of registered models, last training time and readiness."""
    t = tables(spark, base)
    return registry_status_op(t.sensors, t.model_registry)


def models_by_horizon(spark: SparkSession, base: str, max_horizon: int = 24) -> DataFrame:
    """Registered models with horizon up to 24 hours, in ascending horizon order per sensor."""
    reg = tables(spark, base).model_registry.where(F.col("forecast_horizon_hours") <= max_horizon)
    w = Window.partitionBy("sensor_id").orderBy("forecast_horizon_hours", "version_id")
    ranked = reg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 24)
    return ranked.select("sensor_id", "forecast_horizon_hours", "rank", *REGISTRY_COLUMNS[2:])


def registry_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The registry after applying the newest successful fit of every sensor and horizon."""
    t = tables(spark, base)
    return upsert_registry(t.model_registry, t.training_runs).select(*REGISTRY_COLUMNS)


def training_report(spark: SparkSession, base: str) -> DataFrame:
    """Per training run and sensor: successes, failures, mean errors and failure messages."""
    return training_summary(tables(spark, base).training_runs)


def _last_observed(t, before=AS_OF) -> DataFrame:
    """Hourly mean of each sensor's latest non-empty hour before ``before``.

    The latest hour comes from a per-sensor maximum (a partial aggregate), so
    only that hour's readings are averaged.
    """
    r = R.valid_readings(t.measurements, end=before)
    latest = (r.groupBy("sensor_id").agg(F.max(R.TS).alias("_ts"))
               .select("sensor_id", F.date_trunc("hour", F.col("_ts")).alias("time_bucket")))
    return Ev.hourly_means_at(t.measurements.where(F.col(R.TS) < ts_lit(before)), latest)


def forecast_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Last observed hourly value and the highest and lowest upcoming forecast per sensor."""
    t = tables(spark, base)
    fl = t.forecast_log
    sensors = fl.select("sensor_id").distinct()
    last = _last_observed(t).select("sensor_id", F.col("value").alias("last_value"))
    pts = (Ev.newest_forecast(fl)
           .withColumn("time", Ev.target_time(F.col("issued_at"), F.col("horizon_hours")))
           .where(F.col("predicted_value").isNotNull() & (F.col("time") > ts_lit(AS_OF))))
    v, tm = F.col("predicted_value"), F.col("time")
    ext = pts.groupBy("sensor_id").agg(
        F.min_by(F.struct(v.alias("v"), tm.alias("t")), F.struct(-v, tm)).alias("_hi"),
        F.min_by(F.struct(v.alias("v"), tm.alias("t")), F.struct(v, tm)).alias("_lo"))
    return (sensors.join(last, "sensor_id", "left").join(ext, "sensor_id", "left")
            .select("sensor_id", "last_value", F.col("_hi.v").alias("max_value"),
                    F.col("_hi.t").alias("max_time"), F.col("_lo.v").alias("min_value"),
                    F.col("_lo.t").alias("min_time")))


def history_forecast_union(spark: SparkSession, base: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """Recent hourly history and the newest issued forecast of each sensor as one tagged series."""
    t = tables(spark, base)
    fl = t.forecast_log
    sensors = fl.select("sensor_id").distinct()
    start = instant(AS_OF) - timedelta(days=days)
    hist = (R.hourly_series(t.measurements.join(sensors, "sensor_id", "left_semi"), start, AS_OF)
            .select("sensor_id", F.col("time_bucket").alias("timestamp"), "value",
                    F.lit("historical").alias("type")))
    pred = (Ev.newest_forecast(fl)
            .select("sensor_id",
                    Ev.target_time(F.col("issued_at"), F.col("horizon_hours")).alias("timestamp"),
                    F.col("predicted_value").alias("value"), F.lit("predicted").alias("type")))
    return hist.unionByName(pred)


def run_registry_upsert(spark: SparkSession, base: str, out: str) -> str:
    """Write the upserted registry as a new snapshot under ``out``."""
    return sinks.write_snapshot(registry_upsert(spark, base), out)
