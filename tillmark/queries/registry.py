"""Registry for looking up built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tillmark.queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in `tillmark.queries` subpackages, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(tillmark.queries.__path__, "tillmark.queries."):
        if module.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function
                for name, function in functions
                if function.__module__ == module.name and not name.startswith("_")
            }
    return queries
