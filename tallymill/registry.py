"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every ``queries`` module's public functions by name; all take ``(spark, folder)``."""
    plan_packages = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    packages = [
        *(package_info.name for package_info in plan_packages),
        streaming.__name__,
    ]
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
