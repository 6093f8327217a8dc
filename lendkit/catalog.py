"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "reports", "dashboards", "streaming", "models")

# A query takes a SparkSession, a warehouse directory and optional keyword arguments.
Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module in definition order."""
    module = import_module(f"lendkit.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
