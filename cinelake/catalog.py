"""Registry of named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "streaming",
    "analytics",
    "search",
    "recommend",
    "learning",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [import_module(f"cinelake.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB SQL that defines the expected result of `query` from its package's `sql` directory, if any."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(sql: str) -> str:
    """Prepend the referenced `cinelake/sql` views as CTEs so that the SQL is self-contained."""
    view_files = {
        view.name.removesuffix(".sql"): view
        for view in (resources.files("cinelake") / "sql").iterdir()
    }
    ctes = [
        f"{name} AS (\n{prepend_shared_views(view.read_text(encoding='utf-8'))})"
        for name, view in sorted(view_files.items())
        if re.search(rf"\b{name}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
