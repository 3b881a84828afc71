"""The scheduled load: stations, sensors, readings, cursors and rollups, from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import ingest as Ig
from sensorium.operators.rollups import materialize_all
from sensorium.plans.common import AS_OF, tables
from sensorium.plans.ingest_jobs import INITIAL_FETCH_DAYS
from sensorium.session import scratch_dir
from sensorium.sources import payloads as P
from sensorium.sources.runs import RunStore
from sensorium.sources.tables import SCHEMAS

TS = "measurement_timestamp"


def _unseen(rows: DataFrame, key: str, known: DataFrame | None) -> DataFrame:
    """Landed rows that no committed load has taken in; copies within a load count once."""
    rows = rows.dropDuplicates([key])
    return rows if known is None else rows.join(known.select(key), key, "left_anti")


def run_scheduled_ingest(spark: SparkSession, base: str, store: str, station_payloads: DataFrame | None = None,
                         reading_payloads: DataFrame | None = None) -> str:
    """Load landed responses into ``store``, continuing from its last complete load.

    ``base`` has the tables from before the first load; the landed responses are its own unless
    given. Each response is taken in once, by its ``fetch_id`` or ``payload_id``, so a repeated
    or restarted load adds nothing twice. Returns the name of the committed run.

    Tables of a load: ``documents`` and ``requests`` (what was taken in, with success), ``sensors``
    and ``readings`` (added rows), ``station_quarantine`` and ``quarantine`` (rejects with
    reasons), ``rollups`` (sums that readers add up), ``new_stations`` (for their first training)
    and ``stations`` (the whole dimension with the new cursors, written last).
    """
    t = tables(spark, base)
    kept = RunStore(spark, store)

    # Stations and sensors follow from all documents so far, whichever load brought them.
    landed = _unseen(t.station_payloads if station_payloads is None else station_payloads, "fetch_id", kept.read("documents"))
    taken = kept.write("documents", P.scan_station_documents(landed))
    reason = (F.when(F.col("http_status") != 200, "http_status").when(F.col("raw_body").isNull(), "empty_body")
              .otherwise("invalid_document"))
    kept.write("station_quarantine", taken.where("not valid").select("fetch_id", "requested_box_id", "fetched_at", "raw_body",
                                                                     reason.alias("reason")))
    documents = taken.unionByName(kept.read("documents", taken).drop("run"))
    sensor_columns = [f.name for f in SCHEMAS["sensors"].fields]
    earlier = kept.read("sensors", t.sensors).select(*sensor_columns)
    kept.write("sensors", Ig.new_sensors(taken, t.sensors.select(*sensor_columns).unionByName(earlier)))
    stations = Ig.upsert_stations(t.stations, documents, AS_OF, INITIAL_FETCH_DAYS)

    # Bodies are parsed once; later steps read the stored records.
    landed = _unseen(t.reading_payloads if reading_payloads is None else reading_payloads, "payload_id", kept.read("requests"))
    records = kept.write("records", P.clean_reading_records(P.scan_reading_payloads(landed)))
    kept.write("quarantine", records.where("reason is not null"))
    accepted = records.where("reason is null")
    requests = kept.write("requests", P.request_results(landed).select(
        "payload_id", "box_id", "sensor_id", "chunk_from", "chunk_to", "success", "points_fetched", "last_timestamp_in_chunk"))

    usable = accepted.join(requests.where("success").select("payload_id", "box_id"), "payload_id")
    stored = t.measurements.select("id", "sensor_id", "value", TS)
    before = kept.read("readings", stored).select("id", "sensor_id", "value", TS)
    fresh = Ig.new_readings(usable, stored.unionByName(before))
    boxes = usable.groupBy("sensor_id", TS).agg(F.collect_set("box_id").alias("box_ids"))
    readings = kept.write("readings", fresh.join(boxes, ["sensor_id", TS], "left"))

    # The first load also rolls up the readings from before it; later ones only their own.
    rolled = readings.select("sensor_id", "value", TS)
    kept.write("rollups", materialize_all(rolled if kept.last() else stored.select("sensor_id", "value", TS).unionByName(rolled)))

    known = kept.newest("stations")
    new = stations.where("is_new").select("box_id")
    kept.write("new_stations", new if known is None else new.join(known.select("box_id"), "box_id", "left_anti"))
    asked = requests.unionByName(kept.read("requests", requests).drop("run"))
    cursors = Ig.advance_cursors(stations, asked).select("box_id", "new_cursor")
    kept.write("stations", stations.join(cursors, "box_id", "left").withColumn("last_data_fetched", F.col("new_cursor")).drop("new_cursor"))
    return kept.commit()


def current_rollups(spark: SparkSession, store: str) -> DataFrame:
    """Hourly to yearly rollups over everything that complete loads have stored."""
    parts = RunStore(spark, store).read("rollups")
    total, count = F.sum("sum"), F.sum("reading_count")
    return parts.groupBy("rollup", "bucket", "sensor_id").agg(
        (total / count).alias("average_value"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), count.alias("reading_count"))


def load_summary(spark: SparkSession, store: str) -> DataFrame:
    """What all complete loads brought to each station, with its cursor and failed slices."""
    kept = RunStore(spark, store)
    slices = (kept.read("requests").groupBy("box_id", "chunk_from", "chunk_to", "sensor_id").agg(F.bool_or("success").alias("ok"))
              .groupBy("box_id", "chunk_from", "chunk_to").agg(F.bool_and("ok").alias("ok")))
    out = kept.newest("stations").select("box_id", "is_new", "last_data_fetched")
    for name, counted in (
            ("sensors_added", kept.read("sensors").groupBy("box_id").count()),
            ("readings_added", kept.read("readings").select(F.explode("box_ids").alias("box_id")).groupBy("box_id").count()),
            ("failed_slices", slices.where("not ok").groupBy("box_id").count())):
        out = out.join(counted.withColumnRenamed("count", name), "box_id", "left").fillna(0, [name])
    return out.select("box_id", "is_new", "sensors_added", "readings_added", "failed_slices", "last_data_fetched")


def scheduled_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Perform the scheduled load of all landed responses in a fresh store and report it by station."""
    store = scratch_dir(spark, "scheduled-load")
    run_scheduled_ingest(spark, base, store)
    return load_summary(spark, store)
