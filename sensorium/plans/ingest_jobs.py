"""Ingestion jobs: landed reading responses, station documents and the load cursor.

The query functions return what a load would change; the ``run_*``
functions perform the load and write its outputs under a caller-given folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timeutil import iso_millis_text, parse_iso_instant
from sensorium.operators import ingest as Ig
from sensorium.plans.common import AS_OF, tables
from sensorium.sources import payloads as P
from sensorium.sources import sinks
from sensorium.session import checkpoint_dir, kept
from sensorium.sources.tables import SCHEMAS

INITIAL_FETCH_DAYS = 365
CHUNK_DAYS = 4


def measurement_scan(spark: SparkSession, base: str) -> DataFrame:
    """One raw record per element of every landed reading body, text as delivered."""
    return P.scan_reading_payloads(tables(spark, base).reading_payloads)


def _clean(t) -> DataFrame:
    return P.clean_reading_records(P.scan_reading_payloads(t.reading_payloads))


def measurement_clean(spark: SparkSession, base: str) -> DataFrame:
    """Each raw reading record as a typed reading or a reject with its reason."""
    c = _clean(tables(spark, base))
    return c.select("payload_id", "position", "sensor_id", "measurement_timestamp", "value", "reason")


def normalize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered reading time text parsed to a UTC instant or NULL."""
    s = P.scan_reading_payloads(tables(spark, base).reading_payloads).where(~F.col("parse_error"))
    return s.select("payload_id", "position", "created_at_text",
                    parse_iso_instant(F.col("created_at_text")).alias("instant"))


def format_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Request slice bounds and fetch times as UTC ISO text with milliseconds and Z."""
    p = tables(spark, base).reading_payloads
    return p.select("payload_id", iso_millis_text(F.col("chunk_from")).alias("chunk_from_text"),
                    iso_millis_text(F.col("chunk_to")).alias("chunk_to_text"),
                    iso_millis_text(F.col("fetched_at")).alias("fetched_at_text"))


def chunk_report_of(payloads: DataFrame) -> DataFrame:
    """Per request: success, number of accepted readings and the newest accepted instant."""
    return P.request_results(payloads).select("payload_id", "sensor_id", "chunk_from", "chunk_to", "success",
                                              "points_fetched", "last_timestamp_in_chunk")


def chunk_report(spark: SparkSession, base: str) -> DataFrame:
    """Success, accepted reading count and newest reading of every reading request."""
    return chunk_report_of(tables(spark, base).reading_payloads)


def fetch_window(spark: SparkSession, base: str) -> DataFrame:
    """The time window each station's next load must fetch, and whether there is any."""
    return Ig.fetch_windows(tables(spark, base).stations, AS_OF, INITIAL_FETCH_DAYS)


def chunk_plan(spark: SparkSession, base: str) -> DataFrame:
    """Four-day request slices of every station's fetch window for each of its sensors."""
    t = tables(spark, base)
    return Ig.chunk_plan(Ig.fetch_windows(t.stations, AS_OF, INITIAL_FETCH_DAYS), t.sensors,
                         CHUNK_DAYS)


def cursor_advance(spark: SparkSession, base: str) -> DataFrame:
    """Every station's cursor after the landed requests, stopping at the first failed slice."""
    t = tables(spark, base)
    req = P.request_success(t.reading_payloads)
    return Ig.advance_cursors(t.stations, Ig.request_slices(req))


def _accepted(payloads: DataFrame) -> DataFrame:
    return (P.clean_reading_records(P.scan_reading_payloads(payloads))
            .where(F.col("reason").isNull())
            .select("sensor_id", "value", "measurement_timestamp"))


def measurement_append(spark: SparkSession, base: str) -> DataFrame:
    """Accepted landed readings whose (sensor, instant) is not stored yet, lowest value each."""
    t = tables(spark, base)
    return Ig.new_readings(_accepted(t.reading_payloads), t.measurements)


def _ingestable(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("http_status") == 200)


def reading_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The readings a load of the landed responses appends (successful requests only)."""
    t = tables(spark, base)
    return Ig.new_readings(_accepted(_ingestable(t.reading_payloads)), t.measurements)


def stored_readings(spark: SparkSession, base: str, store: str | None) -> DataFrame:
    """The base readings plus everything earlier loads appended under ``store``."""
    t = tables(spark, base)
    m = t.measurements
    if store:
        cols = [f.name for f in SCHEMAS["measurements"].fields]
        try:
            extra = spark.read.parquet(f"{store.rstrip('/')}/measurements").select(*cols)
            m = m.unionByName(extra)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return m


def _append_unseen(rows: DataFrame, path: str) -> None:
    """Append the rows of responses (``payload_id``) that the table at ``path`` lacks."""
    try:
        seen = rows.sparkSession.read.parquet(path).select("payload_id").distinct()
        rows = rows.join(seen, "payload_id", "left_anti").select(*rows.columns)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    kept(rows, "unseen").write.mode("append").parquet(path)


def run_reading_ingest(spark: SparkSession, base: str, store: str) -> dict[str, str]:
    """Perform a load: append new readings, quarantine rejects, report slices, move cursors.

    Outputs under ``store``: ``measurements`` (appended, partitioned by date),
    ``quarantine`` and ``chunk_reports`` (each response once) and a new
    ``stations`` snapshot written last. Running it again on the same input
    appends nothing, because appended readings count as stored.
    """
    t = tables(spark, base)
    checkpoint_dir(spark)
    # Bodies are parsed once: the cleaned records feed the append, the
    # quarantine and the report.
    records = (P.clean_reading_records(P.scan_reading_payloads(t.reading_payloads))
               .join(t.reading_payloads.select("payload_id", "http_status"), "payload_id")
               .checkpoint())
    accepted = (records.where(F.col("reason").isNull() & (F.col("http_status") == 200))
                .select("sensor_id", "value", "measurement_timestamp"))
    stored = stored_readings(spark, base, store)
    fresh = Ig.new_readings(accepted, stored)
    sinks.append_readings(fresh, f"{store}/measurements")
    rejects = (records.where(F.col("reason").isNotNull()).drop("http_status")
               .withColumn("loaded_at", F.current_timestamp()))
    _append_unseen(rejects, f"{store}/quarantine")
    _append_unseen(chunk_report_of(t.reading_payloads).withColumn("loaded_at", F.current_timestamp()),
                   f"{store}/chunk_reports")
    cur = Ig.advance_cursors(t.stations, Ig.request_slices(P.request_success(t.reading_payloads)))
    st = (t.stations.join(cur.select("box_id", "new_cursor"), "box_id", "left")
          .withColumn("last_data_fetched", F.col("new_cursor")).drop("new_cursor"))
    cols = [f.name for f in SCHEMAS["stations"].fields]
    snap = sinks.write_snapshot(st.select(*cols), f"{store}/stations")
    return {"measurements": f"{store}/measurements", "quarantine": f"{store}/quarantine",
            "chunk_reports": f"{store}/chunk_reports", "stations": snap}


# ---------------------------------------------------------------- stations

def station_scan(spark: SparkSession, base: str) -> DataFrame:
    """Landed station documents with a declared schema: one row per fetch, bad ones flagged."""
    d = P.scan_station_documents(tables(spark, base).station_payloads)
    return d.select("fetch_id", "box_id", "name", "exposure", "model", "location", "created_at",
                    "updated_at", "last_measurement_at", "sensor_count", "valid")


def _upserted(t) -> DataFrame:
    docs = P.scan_station_documents(t.station_payloads)
    return Ig.upsert_stations(t.stations, docs, AS_OF, INITIAL_FETCH_DAYS)


def station_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stored stations merged with polled documents; new stations get an initial cursor."""
    u = _upserted(tables(spark, base))
    return u.select("box_id", "name", "last_measurement_at", "last_data_fetched", "created_at",
                    "updated_at", "is_new")


def station_metadata_sync(spark: SparkSession, base: str) -> DataFrame:
    """All stations after applying polled documents, with every stored column and is_new."""
    u = _upserted(tables(spark, base))
    cols = [f.name for f in SCHEMAS["stations"].fields]
    return u.select(*cols, "is_new")


def sensor_sync(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that polled station documents add to the stored sensors."""
    t = tables(spark, base)
    return Ig.new_sensors(P.scan_station_documents(t.station_payloads), t.sensors)


def run_station_metadata_sync(spark: SparkSession, base: str, store: str) -> dict[str, str]:
    """Write new stations and sensors snapshots and quarantine invalid documents.

    Returns the written paths and the ids of new stations under
    ``new_stations`` (a Parquet folder), which the nightly training picks up.
    """
    t = tables(spark, base)
    docs = P.scan_station_documents(t.station_payloads)
    up = Ig.upsert_stations(t.stations, docs, AS_OF, INITIAL_FETCH_DAYS)
    cols = [f.name for f in SCHEMAS["stations"].fields]
    st_path = sinks.write_snapshot(up.select(*cols), f"{store}/stations")
    sensor_cols = [f.name for f in SCHEMAS["sensors"].fields]
    sensors = t.sensors.select(*sensor_cols).unionByName(Ig.new_sensors(docs, t.sensors))
    se_path = sinks.write_snapshot(sensors, f"{store}/sensors")
    bad = docs.where(~F.col("valid")).select(
        "fetch_id", "requested_box_id", "fetched_at", "http_status", "raw_body",
        F.when(F.col("http_status") != 200, "http_status")
         .when(F.col("raw_body").isNull(), "empty_body")
         .otherwise("invalid_document").alias("reason"))
    bad.write.mode("append").parquet(f"{store}/station_quarantine")
    new_path = sinks.write_snapshot(up.where("is_new").select("box_id"), f"{store}/new_stations")
    return {"stations": st_path, "sensors": se_path, "quarantine": f"{store}/station_quarantine",
            "new_stations": new_path}
