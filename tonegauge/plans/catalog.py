"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonegauge.plans import (
    estimates,
    export,
    features,
    learning,
    lexicon,
    performers,
    scores,
    streams,
    themes,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    export,
    lexicon,
    scores,
    performers,
    themes,
    features,
    learning,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
