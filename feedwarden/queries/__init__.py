"""Predefined jobs and reports. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Time-dependent queries accept ``as_of``. Naive timestamps are treated as UTC.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedwarden.queries import (
    bronze,
    cves,
    history,
    packages,
    quality,
    repositories,
    summary,
    threats,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    return {
        name: function
        for module in (
            summary,
            bronze,
            packages,
            history,
            cves,
            repositories,
            quality,
            threats,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
