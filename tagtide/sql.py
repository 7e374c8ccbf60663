"""Reference SQL for the queries, written for readability rather than scale.

Each statement is named after its query and stored in the `sql` directory of the query's package.
The statements run on DuckDB against views named after the input tables, and the tests compare
their results with those of the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("plans", "streaming")


def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in (files(__package__) / package / "sql").iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a query's reference SQL, including the shared CTEs."""
    return with_shared_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs in `terms.sql`, such as `uses` and `global_boards`, to a query."""
    ctes = (files(__package__) / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
