"""Inputs that once broke a load or a training run."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from sensorium.operators.weather import localize


def test_skipped_hour_in_a_half_hour_zone(spark):
    row = spark.sql("select timestamp'2024-10-06 02:30:00' as t").select(
        localize(F.col("t"), F.lit("Australia/Adelaide"), F.lit(1)).cast("string").alias("u")).first()
    assert row.u == "2024-10-05 16:30:00"
