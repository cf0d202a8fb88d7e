"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from cloud_estate import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each `queries` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
