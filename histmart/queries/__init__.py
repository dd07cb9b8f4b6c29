"""Entry points for running every job and report against a directory of recorded tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write their output to a new
directory under ``spark.checkpoint.dir``, and the result is read back from there. The recorded tables
are never modified. ``valid_to`` is returned as a string, because the year 9999 overflows many clients.

``sql/`` contains equivalent DuckDB queries, which the tests use to verify the results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_TOPICS = (
    "ingest",
    "landing",
    "bronze",
    "history",
    "silver",
    "gold",
    "etl",
    "privacy",
    "reports",
    "monitoring",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the topic modules' public functions that take a ``data_dir``, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
