"""Query discovery. A query is any public function of ``(spark, data_dir)`` in ``plans`` or ``streaming``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barrilake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def get_short_description(job: Callable) -> str:
    """Return the first line of a query's or job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
