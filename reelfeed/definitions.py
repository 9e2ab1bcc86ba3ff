"""Registry of the library's queries and their reference SQL definitions.

The SQL uses the DuckDB dialect and is not written to scale. It documents each query, and the tests
compare the results of the two. Each SQL file lives in the ``sql`` directory next to the query's
code and can use the views in ``sources/sql/record_views.sql``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "reelfeed.streaming.queries",
    "reelfeed.plans.queries",
    "reelfeed.plans.stages",
    "reelfeed.quality.queries",
    "reelfeed.analytics.queries",
    "reelfeed.models.queries",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public query functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_live_jobs() -> dict[str, Query]:
    """Return the streaming queries that also accept live input, keyed by name."""
    queries = get_all_queries().items()
    return {
        name: job
        for name, job in queries
        if "live" in inspect.signature(job).parameters
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL over the recorded tables, or None if it has none."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_record_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_record_views(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the shared record views."""
    views = (files("reelfeed.sources") / "sql" / "record_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"
