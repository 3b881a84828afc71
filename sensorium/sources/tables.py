"""Stored tables of the sensor network and their declared schemas.

Every table lives as one Parquet dataset ``<base>/<name>.parquet``. Readers
select the declared columns, so scans prune everything else and a drifting
file schema fails loudly instead of silently adding columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, TS, B, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                          T.TimestampType(), T.BooleanType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stations": _schema(("box_id", S), ("name", S), ("exposure", S), ("model", S),
                        ("current_location", S), ("last_measurement_at", TS),
                        ("last_data_fetched", TS), ("created_at", TS), ("updated_at", TS)),
    "sites": _schema(("box_id", S), ("latitude", D), ("longitude", D), ("timezone", S)),
    "sensors": _schema(("sensor_id", S), ("box_id", S), ("title", S), ("sensor_type", S),
                       ("unit", S), ("icon", S)),
    "measurements": _schema(("id", L), ("sensor_id", S), ("value", D),
                            ("measurement_timestamp", TS)),
    "reading_payloads": _schema(("payload_id", L), ("sensor_id", S), ("box_id", S),
                                ("chunk_from", TS), ("chunk_to", TS), ("fetched_at", TS),
                                ("http_status", I), ("body", S)),
    "station_payloads": _schema(("fetch_id", L), ("box_id", S), ("fetched_at", TS),
                                ("http_status", I), ("body", S)),
    "weather_payloads": _schema(("fetch_id", L), ("box_id", S), ("fetched_at", TS),
                                ("start_date", DT), ("end_date", DT), ("http_status", I),
                                ("body", S)),
    "model_registry": _schema(("sensor_id", S), ("forecast_horizon_hours", I), ("model_name", S),
                              ("model_path", S), ("version_id", I), ("last_trained_at", TS),
                              ("training_duration_seconds", D), ("val_mae", D), ("val_rmse", D),
                              ("val_mape", D), ("val_r2", D)),
    "training_runs": _schema(("run_id", L), ("sensor_id", S), ("forecast_horizon_hours", I),
                             ("started_at", TS), ("training_duration_seconds", D),
                             ("model_path", S), ("best_params", S), ("cv_mae", D),
                             ("cv_rmse", D), ("cv_mape", D), ("cv_r2", D), ("error", S)),
    "forecast_log": _schema(("forecast_id", L), ("sensor_id", S), ("issued_at", TS),
                            ("horizon_hours", I), ("predicted_value", D), ("model_version", I)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, base).measurements``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
