"""Discovery of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from epitally import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public `(spark, data_dir)` functions by name, excluding `common`."""
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - {"common"}
    modules = (
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in sorted(module_names)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
