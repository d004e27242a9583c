"""Reference SQL for each query, used as documentation and for testing against DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_statement(query: Callable) -> str:
    """Read ``sql/<query name>.sql`` from the package that defines the query."""
    package = query.__module__.rpartition(".")[0]
    return (files(package) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
