"""Shared constants and helpers of the jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from sensorium.session import prepare
from sensorium.sources.tables import Tables

# The instant the jobs treat as "now", and the year the readings cover.
AS_OF = "2025-01-01 00:00:00"
YEAR_START = "2024-01-01 00:00:00"
YEAR_END = "2025-01-01 00:00:00"

SQL_DIR = Path(__file__).parent / "sql"


def tables(spark: SparkSession, base: str) -> Tables:
    prepare(spark)
    return Tables(spark, base)


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what the job of that name returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
