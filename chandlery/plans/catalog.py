"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chandlery.plans import (
    decoding,
    ingestion,
    markets,
    models,
    monitoring,
    quality,
    series,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    decoding,
    quality,
    storage,
    monitoring,
    series,
    markets,
    models,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
