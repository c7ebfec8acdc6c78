"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitwatch.plans import (
    audience,
    estimates,
    learning,
    loading,
    rankings,
    reports,
    security,
    selections,
    streams,
    traffic,
)

_QUERY_MODULES = (
    reports,
    loading,
    rankings,
    selections,
    traffic,
    security,
    audience,
    streams,
    estimates,
    learning,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
