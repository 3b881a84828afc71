"""The reading load as a restartable stream over landed responses.

Every micro-batch applies the batch load's rules: parse, validate, keep the
lowest value per ``(sensor_id, instant)``, drop readings already stored,
quarantine rejects and append the rest to the readings table, partitioned by
date. A reading that an earlier batch appended is appended again only with a
lower value and the same id; :func:`appended_readings` returns the lowest. So a batch replayed
after a failure appends nothing twice. New readings are numbered after all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.ingest import last_id, numbered, unknown_readings
from sensorium.sources import payloads as P
from sensorium.sources.tables import SCHEMAS

TS = "measurement_timestamp"
READING_COLUMNS = [f.name for f in SCHEMAS["measurements"].fields]


def _appended(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(*READING_COLUMNS, *(["date"] if with_date else []))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def batch_loader(stored: DataFrame, out: str, quarantine: str):
    """A ``foreachBatch`` function performing one increment of the load."""
    highest_stored = last_id(stored)

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        payloads = batch.where(F.col("http_status") == 200)
        records = P.clean_reading_records(P.scan_reading_payloads(payloads)).persist()
        try:
            accepted = records.where(F.col("reason").isNull()).select(
                "sensor_id", "value", "measurement_timestamp")
            fresh = unknown_readings(accepted, stored)
            earlier = _appended(spark, out, with_date=True)
            lower, highest = None, highest_stored
            if earlier is not None:
                # Only a lower value than the one appended before is news.
                days = fresh.select(F.to_date(TS).alias("date")).distinct()
                known = (earlier.join(days, "date", "left_semi").groupBy("sensor_id", TS)
                         .agg(F.min("value").alias("_lowest"), F.min("id").alias("id")))
                lower = fresh.join(known, ["sensor_id", TS]).where("value < _lowest").select(*READING_COLUMNS)
                fresh = fresh.join(known, ["sensor_id", TS], "left_anti")
                highest = max(highest, last_id(earlier))
            fresh = numbered(fresh, [TS, "sensor_id"], highest).select(*READING_COLUMNS)
            fresh = fresh if lower is None else fresh.unionByName(lower)
            (fresh.withColumn("date", F.to_date("measurement_timestamp"))
                  .write.mode("append").partitionBy("date").parquet(out))
            (records.where(F.col("reason").isNotNull())
                    .withColumn("batch_id", F.lit(batch_id).cast("long"))
                    .write.mode("append").parquet(quarantine))
        finally:
            records.unpersist()
    return load


def start(source: DataFrame, stored: DataFrame, out: str, quarantine: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None):
    """Start the streaming load; ``availableNow`` drains the landed responses and stops."""
    w = (source.writeStream.foreachBatch(batch_loader(stored, out, quarantine))
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def appended_readings(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has appended so far, once per ``(sensor_id, instant)``."""
    got = _appended(spark, out)
    if got is None:
        return spark.createDataFrame([], SCHEMAS["measurements"])
    lowest = got.groupBy("id", "sensor_id", TS).agg(F.min("value").alias("value"))
    return lowest.select(*READING_COLUMNS)
