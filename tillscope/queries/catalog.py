"""Catalog of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries import (
    concentration,
    contribution,
    dashboards,
    loading,
    orders,
    preparation,
    publishing,
    quality,
    repairs,
    revisions,
    steps,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    preparation,
    publishing,
    quality,
    trends,
    contribution,
    concentration,
    dashboards,
    orders,
    repairs,
    revisions,
    streams,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic module, keyed by name, in ``TOPICS`` order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
