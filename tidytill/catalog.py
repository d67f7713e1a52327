"""Query registry. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.cleaning",
    "plans.quality",
    "plans.master_data",
    "plans.analysis",
    "plans.dashboard",
    "plans.workflow",
    "plans.customers",
    "plans.incremental",
    "streaming",
    "plans.approximate",
    "plans.models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = [import_module(f"tidytill.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
