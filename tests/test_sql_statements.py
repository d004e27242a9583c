"""Test each query that has a reference SQL statement against DuckDB's result for it."""

from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

import starline
from tests.support.data import assert_matches_sql

PACKAGE_DIR = Path(starline.__file__).parent


def get_query_function(sql_path):
    """Return the function with the same name as the SQL file from its enclosing package."""
    directory = sql_path.parent.parent
    package = ".".join(directory.relative_to(PACKAGE_DIR.parent).parts)
    modules = [
        import_module(f"{package}.{module_info.name}")
        for module_info in iter_modules([str(directory)])
    ]
    return next(getattr(m, sql_path.stem) for m in modules if hasattr(m, sql_path.stem))


@pytest.mark.parametrize(
    "statement", sorted(PACKAGE_DIR.rglob("*.sql")), ids=lambda path: path.stem
)
def test_query_matches_reference_sql(run, data, statement):
    query = get_query_function(statement)
    assert_matches_sql(run(query), data, query)
