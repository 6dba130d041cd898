"""Reference implementations of the queries in plain DuckDB SQL.

Each query's SQL file is named after its function and stored in the ``sql`` directory next to its module. The SQL
favours clarity over performance, and the tests compare each query's result against it. Statements read the feeds
as views and may use the shared subqueries (CTEs) defined by the files in this directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if its result can't be expressed in SQL."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_shared_subqueries(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_shared_subqueries(statement: str) -> dict[str, str]:
    """Recursively collect the shared subqueries that a statement references, in dependency order."""
    subqueries: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = resources.files(__name__) / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            subqueries |= _resolve_shared_subqueries(sql) | {name: sql}
    return subqueries
