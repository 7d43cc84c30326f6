"""Registry of all queries, keyed by name."""

import inspect

from voltwarden.queries import (
    analysis,
    dashboard,
    operator_app,
    reports,
    scoring,
    series,
    services,
    storage,
    streams,
    training,
)
from voltwarden.queries.common import Query

MODULES = (
    dashboard,
    services,
    operator_app,
    series,
    reports,
    storage,
    scoring,
    training,
    streams,
    analysis,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
