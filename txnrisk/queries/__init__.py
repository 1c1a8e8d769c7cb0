"""Predefined queries over a data folder that contains the standard tables as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data folder is treated as read-only:
queries that run a write job point it at a new folder under ``spark.checkpoint.dir`` and return its
output. Each constant ending in ``_SQL`` is the DuckDB reference SQL for the query above it;
the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the queries in this package's modules and return them keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
