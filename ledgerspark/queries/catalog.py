"""Discover the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(
        queries.__path__, prefix=f"{queries.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters) == ["spark", "data_dir"]
            if (
                has_query_params
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                queries_by_name[name] = function
    return queries_by_name
