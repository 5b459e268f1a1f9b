"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cohorts,
    customers,
    incremental,
    layers,
    models,
    products,
    quality,
    sales,
    streams,
)

TOPICS = (
    layers,
    quality,
    sales,
    products,
    customers,
    cohorts,
    incremental,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
