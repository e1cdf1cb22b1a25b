"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries import (
    deliveries,
    demand,
    forecasting,
    history,
    monitoring,
    preparation,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            deliveries,
            history,
            demand,
            forecasting,
            monitoring,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise ``ValueError`` listing the available names."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
