"""Registry of queries by name, used by the CLI and by tests that iterate over all queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import (
    accuracy,
    dashboard,
    feed,
    forecasts,
    history,
    index,
    live,
    models,
    topic,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        feed,
        topic,
        history,
        training,
        models,
        forecasts,
        live,
        index,
        accuracy,
        dashboard,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
