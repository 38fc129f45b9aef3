"""Helpers for safely building Spark SQL expressions from Python values and conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Scalar = str | int | float | bool | date | datetime | None

# The dollar sign is escaped because Spark substitutes ${...} even inside a string.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal. Datetimes become TIMESTAMP_NTZ, so the session time zone never shifts them."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"{value!r}D"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
    raise TypeError(f"No SQL literal for {value!r}")


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate, or FALSE if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "FALSE"


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND, or return TRUE if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return all_of(*(f"{column} IS NOT NULL" for column in columns))


def case_when(cases: Mapping[Scalar, str], otherwise: Scalar = None) -> str:
    """Build a CASE expression that returns the first value in ``{value: condition}`` whose condition is true."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for value, condition in cases.items()
    )
    return (
        f"CASE {when_clauses} ELSE {literal(otherwise)} END"
        if cases
        else literal(otherwise)
    )


def map_codes(
    expression: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up the value of ``expression`` in a small mapping."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {when_clauses} ELSE {otherwise} END"
        if mapping
        else otherwise
    )


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for DataFrame methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert sort terms such as ``"gross_amount DESC"`` to Columns. Nulls sort lowest in either direction."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc()
            if term.endswith(" DESC")
            else F.expr(term)
        )
        for term in order_by
    ]


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[Scalar]], *columns: str
) -> DataFrame:
    """Create a small settings DataFrame from a VALUES clause, so that Spark knows its size."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS settings({', '.join(columns)})")
