"""Predefined queries that run the library against a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new scratch directory; call the jobs in ``reelgauge.plans`` to persist the output.
Most queries are paired with a reference implementation in DuckDB SQL, which the tests use to
verify their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
