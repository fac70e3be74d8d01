"""Query registry. Each query takes a SparkSession and a directory of exported tables, and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "monitoring",
    "loadtests",
    "analytics",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tarnflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
