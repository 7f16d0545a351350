"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

When given a ``WithWarehouse``, a query also includes the records ingested into that warehouse wherever it
reads current records. The warehouse is not modified.

A query that wraps a job runs it over all dates against a new warehouse in the shared directory and
returns the written output. To run a job against your own warehouse, use ``tillbook.jobs``.

``sql/`` contains DuckDB SQL reference implementations of most queries. The tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.raw import DataDir

Query = Callable[[SparkSession, DataDir], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
        if not m.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
