"""Predefined queries, each of which runs a job against the tables in a data directory.

A query is a function ``(spark, data_dir) -> DataFrame``. It never modifies the data directory.
Output goes to a new directory under ``spark.checkpoint.dir``, and streams run until they have
processed all available input.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is its DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "messages",
    "readings",
    "ingest",
    "analyst",
    "store",
    "topics",
    "series",
    "fleet",
    "places",
    "estimates",
    "models",
    "live",
)


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the ``AREAS`` modules), keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
