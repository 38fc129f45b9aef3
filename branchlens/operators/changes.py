"""Content-based change detection between two snapshots of a table.

A month's *digest* is its row count and the sum of its row hashes, so it is independent of row order and file layout.
A single scan therefore identifies the changed months. Only those are compared row by row, starting with keys and hashes,
so that full rows are shuffled only if they have changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from branchlens.functions.sql import Scalar, to_columns, case_when, literal, is_in
from branchlens.operators.joins import filter_by_keys, union_all
from branchlens.sources.saved import Split
from branchlens.sources.scratch import stage

INSERTED = "INSERTED"
DELETED = "DELETED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"

# Keyed by the first day of each month, or by the empty string for rows with a null date.
Digests = Mapping[str, list[int]]


class AmbiguousKeyError(ValueError):
    """Raised when changes cannot be determined because a key is null or has conflicting rows."""

    def __init__(self, key: str, value: Scalar) -> None:
        super().__init__(
            f"Each row needs a {key} of its own, and {literal(value)} is not one."
        )


def row_hash_sql(columns: Sequence[str]) -> str:
    """Return SQL for a null-aware 64-bit row hash. Plain ``xxhash64`` skips nulls and would miss a value shifting columns."""
    return f"xxhash64({', '.join(f'isnull({column}), {column}' for column in columns)})"


def compute_month_digests(df: DataFrame, date_column: str) -> Digests:
    """Return the digest of each month present in ``date_column``."""
    hashed_df = df.selectExpr(
        f"{Split.by_month(date_column).part} AS month",
        f"{row_hash_sql(df.columns)} AS hash",
    )
    # Sum the signed 32-bit halves of the hashes separately to avoid overflow.
    digest_aggs = to_columns(
        "count(*)",
        "sum(shiftright(hash, 32))",
        "sum(shiftright(shiftleft(hash, 32), 32))",
    )
    return {
        month: digest
        for month, *digest in hashed_df.groupBy("month").agg(*digest_aggs).collect()
    }


def find_changed_months(old_digests: Digests, new_digests: Digests) -> list[str]:
    """Return the months that were added, removed or modified."""
    return sorted(
        month
        for month in {*old_digests, *new_digests}
        if old_digests.get(month) != new_digests.get(month)
    )


def in_months_sql(date_column: str, months: Sequence[str]) -> str:
    """Return a SQL predicate for the given months. Its lower bound is pushed down so that the scan skips earlier data."""
    lower_bound = (
        f"CAST({literal(min(filter(None, months), default=None))} AS TIMESTAMP_NTZ)"
    )
    null_clause = f" OR {date_column} IS NULL" if "" in months else ""
    return f"({date_column} >= {lower_bound}{null_clause}) AND {is_in(Split.by_month(date_column).part, months)}"


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows, raising ``AmbiguousKeyError`` if a key is null or still not unique."""
    hashes_by_key = df.selectExpr(key, f"{row_hash_sql(df.columns)} AS hash").groupBy(
        key
    )
    key_stats = hashes_by_key.agg(
        *to_columns(
            "count(*) > 1 AS repeated",
            f"min(hash) < max(hash) OR {key} IS NULL AS ambiguous",
        )
    )
    violation = (
        key_stats.filter("repeated OR ambiguous")
        .orderBy(*to_columns("NOT ambiguous", key))
        .first()
    )
    if violation and violation.ambiguous:
        raise AmbiguousKeyError(key, violation[key])
    return df.distinct() if violation else df


def diff_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return each changed ``key`` with its ``old`` and ``new`` row, which is null if that snapshot lacks the key.

    ``before_df`` must have one row per key. Exact duplicates in ``after_df`` count once.
    """
    hash_sql = row_hash_sql(before_df.columns)
    hashes_df = union_all(
        before_df.selectExpr(key, f"{hash_sql} AS old"),
        after_df.selectExpr(key, f"{hash_sql} AS new"),
    )
    compared_df = hashes_df.groupBy(key).agg(
        *to_columns("max(old) <=> min(new) AND max(old) <=> max(new) AS same")
    )
    changed_keys = stage(compared_df.filter("NOT same").select(key), "differing")
    if not changed_keys.filter(f"{key} IS NULL").isEmpty():
        raise AmbiguousKeyError(key, None)
    old_df = filter_by_keys(before_df, changed_keys, [key])
    new_df = deduplicate_by_key(
        stage(filter_by_keys(after_df, changed_keys, [key]), "new"), key
    )
    return to_keyed_struct(old_df, key, "old").join(
        to_keyed_struct(new_df, key, "new"), key, "full"
    )


def to_keyed_struct(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Select the key and the full row as a struct column named ``alias``."""
    return df.selectExpr(key, f"struct(*) AS {alias}")


def with_change_operation(changes: DataFrame) -> DataFrame:
    """Add the ``change`` type from ``old`` to ``new`` and, for updates, the ``changed_columns`` in alphabetical order."""
    columns = sorted(changes.schema["new"].dataType.names)
    changed_columns_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, {literal(column)})"
        for column in columns
    )
    operation_sql = case_when(
        {INSERTED: "old IS NULL", DELETED: "new IS NULL", UNCHANGED: "old = new"},
        UPDATED,
    )
    return changes.selectExpr(
        "*",
        f"{operation_sql} AS change",
        f"IF(change = '{UPDATED}', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
    )
