"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.queries import (
    datamart,
    features,
    portfolio,
    preparation,
    quality,
    registry,
    scores,
    serving,
    streams,
    training,
)

_TOPIC_MODULES = (
    datamart,
    quality,
    portfolio,
    features,
    preparation,
    training,
    registry,
    serving,
    scores,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
