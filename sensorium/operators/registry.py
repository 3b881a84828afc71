"""Model registry operators: status, upserts from training results and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["sensor_id", "forecast_horizon_hours"]


def registry_status(sensors: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per sensor: model count, latest training time and whether it can forecast."""
    agg = registry.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("model_count"),
                                           F.max("last_trained_at").alias("last_trained_at"))
    out = sensors.select("sensor_id").distinct().join(agg, "sensor_id", "left")
    n = F.coalesce(F.col("model_count"), F.lit(0)).cast("long")
    return out.select("sensor_id", n.alias("model_count"), "last_trained_at",
                      (n >= 1).alias("ready"))


def latest_successes(results: DataFrame) -> DataFrame:
    """The newest successful fit per sensor and horizon.

    Success means no error, a horizon and a model path. Ties on the start time
    go to the larger run id, then the larger path.
    """
    ok = results.where(F.col("error").isNull() & F.col("forecast_horizon_hours").isNotNull()
                       & F.col("model_path").isNotNull())
    cols = ["run_id", "started_at", "training_duration_seconds", "model_path", "cv_mae",
            "cv_rmse", "cv_mape", "cv_r2"]
    best = ok.groupBy(*KEYS).agg(
        F.max_by(F.struct(*cols), F.struct("started_at", "run_id", "model_path")).alias("r"))
    return best.select(*KEYS, *[F.col(f"r.{c}").alias(c) for c in cols])


def upsert_registry(registry: DataFrame, results: DataFrame,
                    default_name: str = "forecast_model") -> DataFrame:
    """Apply the newest successful fits to the registry, keyed by sensor and horizon.

    A horizon with a new fit gets its path, duration, training time and
    cross-validated metrics, and its version goes up by one (1 for a new
    row). Horizons without a new fit, including failed ones, keep their row.
    """
    new = latest_successes(results).withColumn("_has", F.lit(True))
    j = registry.alias("o").join(new.alias("n"), KEYS, "full_outer")
    has = F.coalesce(F.col("_has"), F.lit(False))

    def pick(new_col: str, old_col: str):
        return F.when(has, F.col(f"n.{new_col}")).otherwise(F.col(f"o.{old_col}"))

    name = F.coalesce(F.col("o.model_name"),
                      F.concat(F.lit(default_name + "_h"), F.col("forecast_horizon_hours").cast("string")))
    version = F.when(has, F.coalesce(F.col("o.version_id"), F.lit(0)) + 1).otherwise(F.col("o.version_id"))
    return j.select(
        "sensor_id", "forecast_horizon_hours", name.alias("model_name"),
        pick("model_path", "model_path").alias("model_path"),
        version.cast("int").alias("version_id"),
        pick("started_at", "last_trained_at").alias("last_trained_at"),
        pick("training_duration_seconds", "training_duration_seconds").alias("training_duration_seconds"),
        pick("cv_mae", "val_mae").alias("val_mae"), pick("cv_rmse", "val_rmse").alias("val_rmse"),
        pick("cv_mape", "val_mape").alias("val_mape"), pick("cv_r2", "val_r2").alias("val_r2"))


def training_summary(results: DataFrame) -> DataFrame:
    """Per training run and sensor: result counts, mean errors and distinct failure messages.

    Identical result rows count once. Messages are sorted by code point and
    kept exactly (line breaks included).
    """
    r = results.distinct()
    ok = F.col("error").isNull()
    g = r.groupBy("run_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_results"), F.count_if(ok).alias("n_success"),
        F.count_if(~ok).alias("n_failed"),
        (100 * F.avg(F.when(ok, F.col("cv_mape")))).alias("mean_mape_pct"),
        F.avg(F.when(ok, F.col("cv_mae"))).alias("mean_cv_mae"),
        F.sort_array(F.collect_set("error")).alias("errors"))
    return g.select("run_id", "sensor_id", F.col("n_results").cast("long"),
                    F.col("n_success").cast("long"), F.col("n_failed").cast("long"),
                    "mean_mape_pct", "mean_cv_mae", "errors")
