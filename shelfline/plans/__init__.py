"""Named queries over a directory of stored tables.

Every public query function takes ``(spark, data_dir)`` and returns a DataFrame. A query that runs
a job creates an output directory in the shared workspace and returns what the job wrote there.
Where a query can be expressed in SQL, the adjacent ``*_SQL`` constant holds a DuckDB reference
implementation that the tests compare it against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingest",
    "reports",
    "quality",
    "history",
    "streaming",
    "reviews",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
