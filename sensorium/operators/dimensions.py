"""Dimension operators: pages, lookups, metadata joins, integrity rules and patches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``skip + 1 .. skip + limit`` in ``order`` with their 1-based ``position``.

    The sort is a distributed top-k (``skip + limit`` rows); only that bounded
    result is numbered.
    """
    top = df.orderBy(F.col(order).asc_nulls_last()).limit(skip + limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(F.col(order).asc_nulls_last())))
    return numbered.where(F.col("position") > skip).withColumn("position", F.col("position").cast("int"))


def page_per_group(df: DataFrame, group: str, order: str, skip: int = 0,
                   limit: int = 100) -> DataFrame:
    """The same page inside every group (``position`` restarts per group)."""
    w = Window.partitionBy(group).orderBy(F.col(order).asc_nulls_last())
    return (df.withColumn("position", F.row_number().over(w))
              .where((F.col("position") > skip) & (F.col("position") <= skip + limit))
              .withColumn("position", F.col("position").cast("int")))


# Column length limits of the stored schema (characters).
STATION_LIMITS = {"box_id": 50, "name": 100, "exposure": 50, "model": 100}
SENSOR_LIMITS = {"sensor_id": 50, "sensor_type": 50, "title": 100, "unit": 20, "icon": 50}


def _violations(df: DataFrame, table: str, rule: str, key: Column, cond: Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 key.cast("string").alias("row_key"))


def _repeated(df: DataFrame, cols: list[str], key: str, table: str, rule: str) -> DataFrame:
    w = Window.partitionBy(*cols)
    return _violations(df.withColumn("_n", F.count(F.lit(1)).over(w)), table, rule, F.col(key),
                       (F.col("_n") > 1) & F.col(cols[0]).isNotNull())


def _too_long(df: DataFrame, limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    return cond


def integrity_violations(stations: DataFrame, sensors: DataFrame,
                         measurements: DataFrame) -> DataFrame:
    """Every violation of the key, reference, not-null and length rules.

    Returns distinct ``(table_name, rule, row_key)`` rows. Duplicate checks on
    measurements group identical rows (a partial aggregate per rule), orphan
    checks are anti joins against the dimension.
    """
    st = stations
    parts = [
        _repeated(st, ["box_id"], "box_id", "stations", "dup_key"),
        _repeated(st, ["name"], "box_id", "stations", "dup_name"),
        _violations(st, "stations", "not_null", F.col("box_id"),
                    F.col("name").isNull() | F.col("created_at").isNull() | F.col("updated_at").isNull()),
        _violations(st, "stations", "too_long", F.col("box_id"), _too_long(st, STATION_LIMITS)),
    ]
    se = sensors
    known_boxes = st.select("box_id").where(F.col("box_id").isNotNull()).distinct()
    parts += [
        _repeated(se, ["sensor_id"], "sensor_id", "sensors", "dup_key"),
        _violations(se.where(F.col("box_id").isNotNull()).join(known_boxes, "box_id", "left_anti"),
                    "sensors", "orphan", F.col("sensor_id"), F.lit(True)),
        _violations(se, "sensors", "not_null", F.col("sensor_id"),
                    F.col("sensor_type").isNull() | F.col("unit").isNull()),
        _violations(se, "sensors", "too_long", F.col("sensor_id"), _too_long(se, SENSOR_LIMITS)),
    ]
    m = measurements.select("id", "sensor_id", "value", "measurement_timestamp")
    dups = (m.groupBy("id", "sensor_id", "value", "measurement_timestamp").count()
             .where(F.col("count") > 1))
    known_sensors = se.select("sensor_id").distinct()
    finite = (~F.isnan("value") & (F.col("value") != F.lit(float("inf")))
              & (F.col("value") != F.lit(float("-inf"))))
    parts += [
        _violations(dups, "measurements", "dup_key", F.col("id"), F.lit(True)),
        _violations(m.join(known_sensors, "sensor_id", "left_anti"), "measurements", "orphan",
                    F.col("id"), F.lit(True)),
        _violations(m, "measurements", "not_finite", F.col("id"),
                    F.col("value").isNull() | ~finite),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def apply_patch(current: DataFrame, patches: DataFrame, key: str,
                columns: list[str] | None = None) -> DataFrame:
    """Overwrite only the supplied fields of matching rows.

    ``patches`` holds ``key``, an array column ``set_fields`` naming the
    supplied fields, and one column per patchable field. A field listed in
    ``set_fields`` is replaced, even by an explicit NULL; an absent field keeps
    the stored value. Rows without a patch are unchanged; patches for unknown
    keys are ignored. When several patches target one key, the last one by
    ``patch_seq`` wins.
    """
    cols = columns or [c for c in current.columns if c != key]
    p = patches
    if "patch_seq" in p.columns:
        latest = Window.partitionBy(key).orderBy(F.col("patch_seq").desc())
        p = p.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")
    p = p.select(key, "set_fields", *[F.col(c).alias(f"_new_{c}") for c in cols if c in p.columns])
    j = current.join(p, key, "left")
    out = [F.col(key)]
    for c in current.columns:
        if c == key:
            continue
        if c in cols and f"_new_{c}" in j.columns:
            supplied = F.coalesce(F.array_contains(F.col("set_fields"), F.lit(c)), F.lit(False))
            out.append(F.when(supplied, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def changed_fields(before: DataFrame, after: DataFrame, key: str, entity: str) -> DataFrame:
    """Long audit of a patch: ``(entity, row_key, field, old_value, new_value)`` per changed field.

    Values are compared NULL-safely and rendered as text.
    """
    fields = [c for c in before.columns if c != key]
    j = before.alias("b").join(after.alias("a"), key)
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"b.{c}").cast("string").alias("old_value"),
                               F.col(f"a.{c}").cast("string").alias("new_value"),
                               (~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))).alias("changed"))
                      for c in fields])
    e = j.select(F.col(key).cast("string").alias("row_key"), F.explode(pairs).alias("p"))
    return e.where("p.changed").select(F.lit(entity).alias("entity"), "row_key",
                                       F.col("p.field").alias("field"), F.col("p.old_value").alias("old_value"),
                                       F.col("p.new_value").alias("new_value"))
