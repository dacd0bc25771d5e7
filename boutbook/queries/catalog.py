"""Discover queries by name and load their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from boutbook import queries

Query = Callable[[SparkSession, str], DataFrame]

# SQL helpers called with method syntax. A single statement can't define macros, so each call
# is expanded to the equivalent chain of built-in functions, in the order listed here.
SQL_HELPERS = {
    ".cleaned()": ".lower().stripped()",
    ".stripped()": (
        r".regexp_replace('^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')"
    ),
    ".unless_nan()": ".list_value().list_filter(lambda n: NOT isnan(n))[1]",
    ".as_int()": ".list_value().apply(lambda n: if(n = floor(n), try_cast(n AS INT), NULL))[1]",
    ".as_jvm_text()": (
        ".list_value().apply(lambda n: if(abs(n) < 1e7, (n + 0)::VARCHAR,"
        r" regexp_replace(printf('%.14E', n), '(\.\d+?)0*E\+0?', '\1E')))[1]"
    ),
    ".as_uuid()": (
        ".to_json().sha1()"
        r".regexp_replace('(.{8}).(.{4})..(.{3})..(.{3}).(.{12}).*', '\1-\2-5\3-8\4-\5')"
    ),
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``boutbook.queries`` subpackage, keyed by name."""
    modules = iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: query
        for module in modules
        if module.ispkg
        for name, query in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if query.__module__ == module.name and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's DuckDB SQL from the adjacent ``.sql`` file, or return None if absent."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return with_shared_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_sql(statement: str) -> str:
    """Prepend ``shared.sql`` and expand helpers so the statement runs on the standard tables."""
    shared_sql = (resources.files(queries) / "shared.sql").read_text("utf-8")
    sql = f"{shared_sql}SELECT * FROM (\n{statement}\n)"
    for call, expansion in SQL_HELPERS.items():
        sql = sql.replace(call, expansion)
    return sql
