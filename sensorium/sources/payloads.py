"""Landed upstream responses: reading arrays, station documents and hourly weather.

Bodies are parsed with declared schemas (never inferred). Spark's JSON reader
ignores text after the first value and takes an object for an array of one, so
the shape of a body is checked before a parse result is trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.functions.timeutil import parse_iso_instant

READING_RECORD = T.StructType([
    T.StructField("createdAt", T.StringType()),
    T.StructField("value", T.StringType()),
])

STATION_SENSOR = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("sensorType", T.StringType()),
    T.StructField("icon", T.StringType()),
])

STATION_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exposure", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("currentLocation", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("lastMeasurementAt", T.StringType()),
    T.StructField("sensors", T.ArrayType(STATION_SENSOR)),
])

WEATHER_VARIABLES = {
    "relative_humidity_2m": "weather_humidity",
    "cloud_cover": "weather_cloud_cover",
    "wind_speed_10m": "weather_wind_speed",
    "global_tilted_irradiance": "weather_radiation_ghi",
}

WEATHER_DOCUMENT = T.StructType([
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(k, T.ArrayType(T.DoubleType())) for k in WEATHER_VARIABLES])),
])


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def looks_like_object(text: Column) -> Column:
    """Whether text starts with ``{`` and ends with ``}`` (surrounding blanks allowed).

    Anchored patterns only look at the ends of a body, which can be megabytes long.
    """
    return text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")


# ---------------------------------------------------------------- readings

# A value delivered as a JSON number. JSON readers render numbers anew (0.60 as 0.6), so it
# is put in quotes before parsing.
BARE_VALUE = (r'("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}])')


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reading_elements(body: Column) -> Column:
    """The JSON texts of a body's elements, NULL unless the whole body is one JSON array.

    The body is parsed as the first of two arrays: text that follows its first value either
    breaks the outer array or changes its length.
    """
    quoted = F.regexp_replace(body, BARE_VALUE, '$1"$2"$3')
    both = F.from_json(F.concat(F.lit("["), quoted, F.lit(',["end"]]')), "array<array<string>>", STRICT_JSON)
    # The filter over one parse result names it, so that a body is parsed once.
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & (F.get(F.get(b, F.lit(1)), F.lit(0)) == "end"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def reading_record(element: Column) -> Column:
    """``createdAt`` and ``value`` of an element as text; both NULL where it is not an object."""
    return F.from_json(F.when(element.startswith("{"), element), READING_RECORD, STRICT_JSON)


def scan_reading_payloads(payloads: DataFrame) -> DataFrame:
    """One raw record per array element of every non-NULL reading body.

    Returns ``payload_id, sensor_id, position, created_at_text, value_text,
    parse_error``. A body that is not a JSON array as a whole gives one row
    with ``parse_error`` true and NULL position and texts; an empty array gives
    no row. An element that is not an object has NULL texts. Texts are kept as
    delivered, numbers with all their digits.
    """
    # Only the elements leave the explode: a column with the whole body would be copied into every record.
    elements = F.transform(reading_elements(F.col("body")), lambda e: F.struct(e.alias("text")))
    no_array = F.array(F.lit(None).cast("struct<text: string>"))
    e = payloads.where(F.col("body").isNotNull()).select(
        "payload_id", "sensor_id", F.posexplode(F.coalesce(elements, no_array)).alias("_pos", "_e"))
    e = e.withColumn("parse_error", F.col("_e").isNull()).withColumn("_r", reading_record(F.col("_e.text")))
    return e.select("payload_id", "sensor_id",
                    F.when(~F.col("parse_error"), F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_r.createdAt").alias("created_at_text"),
                    F.col("_r.value").alias("value_text"), "parse_error")


# A reading value: a plain decimal number with an optional exponent, after
# trimming blanks. Decimal commas, "nan", "inf" and "--" do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_reading_value(text: Column) -> Column:
    """A finite double from delivered value text, else NULL."""
    t = _trimmed(text)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v)


def clean_reading_records(records: DataFrame) -> DataFrame:
    """Typed reading or reject reason for every raw record of a parsed body.

    Returns ``payload_id, position, sensor_id, measurement_timestamp, value,
    reason`` with reason NULL (accepted), ``bad_time`` or ``bad_value``.
    """
    r = records.where(~F.col("parse_error"))
    ts = parse_iso_instant(F.col("created_at_text"))
    v = parse_reading_value(F.col("value_text"))
    r = r.select("payload_id", "position", "sensor_id", ts.alias("_ts"), v.alias("_v"),
                 "created_at_text", "value_text")
    reason = (F.when(F.col("_ts").isNull(), "bad_time")
               .when(F.col("_v").isNull(), "bad_value"))
    return r.select("payload_id", "position", "sensor_id",
                    F.col("_ts").alias("measurement_timestamp"), F.col("_v").alias("value"),
                    reason.alias("reason"), "created_at_text", "value_text")


def request_success(payloads: DataFrame) -> DataFrame:
    """The requests with ``success``: status 200 and a body that is a JSON array."""
    ok = (F.col("http_status") == 200) & reading_elements(F.col("body")).isNotNull()
    return payloads.select("*", F.coalesce(ok, F.lit(False)).alias("success"))


def request_results(payloads: DataFrame) -> DataFrame:
    """The requests with ``success``, ``points_fetched`` and ``last_timestamp_in_chunk``.

    Each body is parsed once, in the row that holds it. Accepted readings count, repeats too;
    a failed request has none.
    """
    def accepted_instant(element: Column) -> Column:
        record = reading_record(element)
        return F.when(parse_reading_value(record["value"]).isNotNull(), parse_iso_instant(record["createdAt"]))

    elements = F.when(F.col("http_status") == 200, reading_elements(F.col("body")))
    instants = F.filter(F.transform("_elements", accepted_instant), lambda t: t.isNotNull())
    parsed = payloads.withColumn("_elements", elements).withColumn("_instants", instants)
    return parsed.select(*payloads.columns, F.col("_elements").isNotNull().alias("success"),
                         F.coalesce(F.array_size("_instants"), F.lit(0)).cast("long").alias("points_fetched"),
                         F.array_max("_instants").alias("last_timestamp_in_chunk"))


# ---------------------------------------------------------------- stations

def scan_station_documents(payloads: DataFrame) -> DataFrame:
    """One row per landed station document (copies of a fetch counted once).

    ``valid`` means status 200, a JSON object and a non-empty ``_id``. Valid
    rows carry the parsed fields (times as UTC instants, NULL when missing
    or unparsable), the sensors array and its length; invalid rows keep the
    requested box id and the raw text for quarantine.
    """
    p = payloads.dropDuplicates(["fetch_id"])
    doc = F.when(looks_like_object(F.col("body")), F.from_json(F.col("body"), STATION_DOCUMENT))
    p = p.select("fetch_id", F.col("box_id").alias("requested_box_id"), "fetched_at",
                 "http_status", "body", doc.alias("d"))
    valid = ((F.col("http_status") == 200) & F.col("d").isNotNull()
             & F.col("d._id").isNotNull() & (F.length(F.col("d._id")) > 0))
    valid = F.coalesce(valid, F.lit(False))

    def v(c: Column) -> Column:
        return F.when(valid, c)

    return p.select(
        "fetch_id", "requested_box_id", "fetched_at", "http_status",
        valid.alias("valid"),
        F.when(valid, F.col("d._id")).otherwise(F.col("requested_box_id")).alias("box_id"),
        v(F.col("d.name")).alias("name"), v(F.col("d.exposure")).alias("exposure"),
        v(F.col("d.model")).alias("model"), v(F.col("d.currentLocation")).alias("location"),
        v(parse_iso_instant(F.col("d.createdAt"))).alias("created_at"),
        v(parse_iso_instant(F.col("d.updatedAt"))).alias("updated_at"),
        v(parse_iso_instant(F.col("d.lastMeasurementAt"))).alias("last_measurement_at"),
        v(F.coalesce(F.size(F.col("d.sensors")), F.lit(0))).cast("int").alias("sensor_count"),
        v(F.col("d.sensors")).alias("sensors"),
        F.when(~valid, F.col("body")).alias("raw_body"))


# ---------------------------------------------------------------- weather

def scan_weather_documents(payloads: DataFrame) -> DataFrame:
    """One row per hourly slot of every successful, parsable weather response.

    Returns ``fetch_id, box_id, fetched_at, position (from 1), local_text`` and
    the four weather variables (JSON null gives NULL).
    """
    doc = F.when(looks_like_object(F.col("body")), F.from_json(F.col("body"), WEATHER_DOCUMENT))
    p = (payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
         .select("fetch_id", "box_id", "fetched_at", doc.alias("d"))
         .where(F.col("d.hourly.time").isNotNull()))
    e = p.select("fetch_id", "box_id", "fetched_at", "d",
                 F.posexplode("d.hourly.time").alias("_i", "local_text"))
    pos = F.col("_i") + 1
    return e.select("fetch_id", "box_id", "fetched_at", pos.cast("int").alias("position"),
                    "local_text",
                    *[F.try_element_at(F.col(f"d.hourly.{k}"), pos).alias(v)
                      for k, v in WEATHER_VARIABLES.items()])
