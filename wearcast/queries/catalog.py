"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wearcast.queries import (
    datasets,
    evaluation,
    exploration,
    features,
    ingestion,
    quality,
    series,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    quality,
    exploration,
    series,
    features,
    datasets,
    training,
    evaluation,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
