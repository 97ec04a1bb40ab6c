"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isohyet.queries import (
    analytics,
    ingestion,
    medallion,
    monitoring,
    revisions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingestion, medallion, revisions, streams, monitoring, analytics)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
