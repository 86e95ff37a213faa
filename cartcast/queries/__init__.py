"""Predefined queries over a directory of the shop's tables.

A query is a public function `(spark, data_dir) -> DataFrame` in one of the modules below. Any output it
writes goes to a new directory under `spark.checkpoint.dir`. If its result can be expressed in SQL, the
`<NAME>_SQL` constant in the same module holds the equivalent DuckDB query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries import (
    actions,
    audits,
    behavior,
    counts,
    files,
    live,
    predictions,
    runs,
    samples,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    files,
    actions,
    counts,
    windows,
    samples,
    predictions,
    runs,
    behavior,
    audits,
    live,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
