"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mealmill.queries import (
    ingestion,
    insights,
    loading,
    reporting,
    streams,
    transformation,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def queries_by_name() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            transformation,
            loading,
            upkeep,
            reporting,
            streams,
            insights,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
