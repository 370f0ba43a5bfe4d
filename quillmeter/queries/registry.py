"""Registry of the built-in queries, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillmeter.queries import (
    corpora,
    estimates,
    indexes,
    learning,
    networks,
    searches,
    streams,
    trip_loads,
    trip_quality,
    trip_reports,
    trip_statistics,
    word_counts,
)

MODULES = (
    word_counts,
    corpora,
    indexes,
    searches,
    trip_reports,
    trip_loads,
    trip_quality,
    trip_statistics,
    streams,
    estimates,
    networks,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the query `name`, or None if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
