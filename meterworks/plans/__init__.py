"""Predefined plans that run against a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory is read-only and holds the tables in ``schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Plans run jobs
that write output in a fresh workspace and return that output, so they act as dry runs on real data. Each module's
companion ``<module>_sql`` defines the equivalent DuckDB reference queries for the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "rollups",
    "exports",
    "requests",
    "landing",
    "quality",
    "demand",
    "revisions",
    "streams",
    "models",
)


def catalogue() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
