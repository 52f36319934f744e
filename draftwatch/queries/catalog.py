"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from draftwatch.queries import (
    contents,
    estimates,
    history,
    quality,
    reports,
    steps,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (reports, contents, history, quality, estimates, stored, streams, steps)


def get_named_queries() -> dict[str, Query]:
    """Return all functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }
