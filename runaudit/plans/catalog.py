"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runaudit.plans import (
    customers,
    forecasts,
    lineage,
    quality,
    registry,
    reports,
    reviews,
    runs,
    service,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    service,
    runs,
    quality,
    customers,
    reviews,
    registry,
    reports,
    lineage,
    forecasts,
    streams,
)


def queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
