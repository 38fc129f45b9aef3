"""Reference DuckDB SQL for each job, used as an independent check on the Spark code.

Each statement is a ``.sql`` file next to its job, written for the default as-of time and policy. A first line of
``-- uses: a, b`` declares dependencies on other statements, which it reads as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_statements()


def statement(name: str) -> str:
    """Return the named SQL statement, ready to run against views named after the source tables."""
    return prepend_dependency_ctes(_load_sql_statements()[name])


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    header = sql.partition("\n")[0]
    names = (
        header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_load_sql_statements()[name]), name)
    ]
