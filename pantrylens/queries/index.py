"""Look up predefined queries by name."""

import inspect

from pantrylens.queries import (
    clusters,
    deliveries,
    ingestion,
    labels,
    profiling,
    streams,
    training,
)
from pantrylens.queries.dataset import Query


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            profiling,
            deliveries,
            clusters,
            training,
            labels,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise `ValueError` if it does not exist."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    return queries[name]
