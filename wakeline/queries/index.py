"""Registry for looking up the built-in queries and their SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    catalog,
    control,
    estimates,
    landing,
    log,
    merges,
    repairs,
    runs,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    runs,
    log,
    landing,
    merges,
    control,
    catalog,
    repairs,
    traffic,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the DuckDB equivalent of ``query``, or None if it cannot be expressed in plain SQL."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
