"""Catalog of the jobs by name, for runners and schedulers."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = ["series_jobs", "rollup_jobs", "explore_jobs", "dimension_jobs", "feature_jobs",
           "forecast_jobs", "ingest_jobs", "weather_jobs", "export_jobs", "model_jobs",
           "stream_jobs", "upkeep_jobs", "climate_jobs",
           "schedule_jobs"]

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every public ``(spark, base) -> DataFrame`` job of the plan modules, by name.

    Functions whose name starts with ``run_`` perform writes and are listed by
    :func:`runners` instead.
    """
    out: dict[str, Job] = {}
    for m in MODULES:
        mod = importlib.import_module(f"sensorium.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def runners() -> dict[str, Callable[..., object]]:
    """The jobs with side effects: ``run_<name>(spark, base, out)``."""
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"sensorium.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and name.startswith("run_"):
                out[name[len("run_"):]] = fn
    return out
