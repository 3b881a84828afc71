"""Scheduled loads: split, repeated and interrupted loads give the state of one whole load."""

from pathlib import Path

import sensorium.plans.schedule_jobs as J
from conftest import assert_same_rows
from sensorium.plans.common import tables
from sensorium.plans.ingest_jobs import reading_ingest, sensor_sync
from sensorium.sources.runs import RunStore

STATE = ("readings", "sensors", "quarantine", "station_quarantine", "requests")


def rows(df, *drop):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.drop("run", *drop).collect()), key=repr)


def state(spark, store):
    """All tables of a store; readings apart from their ids, which follow the order of loading."""
    kept = RunStore(spark, store)
    ids = sorted(r["id"] for r in kept.read("readings").select("id").collect())
    return ([rows(kept.read(t).drop("box_ids", "id")) for t in STATE] + [ids] + [rows(J.load_summary(spark, store)), rows(J.current_rollups(spark, store))])


def test_summary_matches_statement(spark, sf001, sf01):
    sql = (Path(J.__file__).parent / "scheduled_cursors.sql").read_text()
    for base in (sf001, sf01):
        found = J.scheduled_ingest(spark, base)
        assert_same_rows(found.select("box_id", "is_new", "failed_slices", "last_data_fetched"), base, sql)
        assert found.groupBy().sum("readings_added").first()[0] == reading_ingest(spark, base).count()
