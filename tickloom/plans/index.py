"""Registry of the predefined queries and their DuckDB SQL equivalents."""

import inspect
import re
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "live",
    "reports",
    "archive",
    "quality",
    "prices",
    "market",
    "models",
)


def discover_queries(areas: Sequence[str] = AREAS) -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in areas]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load a self-contained statement for each query that has an exact SQL equivalent."""
    return {
        name: with_views(sql)
        for area in AREAS
        for name, sql in _read_sql_files(area).items()
    }


def with_views(sql: str) -> str:
    """Prepend CTEs for the shared views in `views/` that `sql` references."""
    ctes = [
        f"{name} AS (\n{with_views(view_sql)})"
        for name, view_sql in _read_sql_files("views").items()
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def _read_sql_files(folder: str) -> dict[str, str]:
    files = sorted(
        (resources.files(__package__) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
