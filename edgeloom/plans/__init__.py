"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL have a reference ``.sql`` file of the same name in their package,
written for DuckDB against views named after the tables. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_DOMAINS = (
    "bikes",
    "social",
    "management",
    "teams",
    "roads",
    "records",
    "quality",
    "streams",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{domain}.queries") for domain in QUERY_DOMAINS
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query`` with its default arguments, or ``None`` if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
