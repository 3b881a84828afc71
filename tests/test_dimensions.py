"""Partial updates of dimension rows: supplied fields overwrite, absent fields stay."""

from __future__ import annotations

from sensorium.operators.dimensions import apply_patch, changed_fields


def test_explicit_null_differs_from_absent_field(spark):
    cur = spark.createDataFrame([("a", "Name A", "outdoor", "m1"), ("b", "Name B", None, "m2")],
                                "box_id string, name string, exposure string, model string")
    patches = spark.createDataFrame(
        [("a", ["model"], None, "ignored", None, 1),          # explicit NULL for model
         ("b", ["name", "exposure"], "B2", "indoor", "x", 1),  # model absent: kept
         ("b", ["name"], "B3", None, None, 2),                # later patch for b wins
         ("zz", ["name"], "unknown", None, None, 1)],          # unknown key: ignored
        "box_id string, set_fields array<string>, name string, exposure string, model string, patch_seq int")
    out = {r["box_id"]: r for r in apply_patch(cur, patches, "box_id").collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"]["name"], out["a"]["exposure"], out["a"]["model"]) == ("Name A", "outdoor", None)
    assert (out["b"]["name"], out["b"]["exposure"], out["b"]["model"]) == ("B3", None, "m2")
    diff = {(r["row_key"], r["field"]) for r in changed_fields(cur, apply_patch(cur, patches, "box_id"),
                                                                "box_id", "station").collect()}
    assert diff == {("a", "model"), ("b", "name")}
