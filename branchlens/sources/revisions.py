"""Incremental, merge-on-read updates for large saved tables.

A revision appends the new rows plus a retraction for each outdated row. Retractions are cancelled against the
original rows at read time. The table's rows must be distinct.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from branchlens.operators.joins import filter_by_keys, union_all
from branchlens.sources.saved import WEIGHT_COLUMN, SavedTable, cancel_retractions
from branchlens.sources.scratch import stage
from branchlens.sources.sizes import estimate_input_bytes

# Opening a directory costs about as much as reading this many bytes; a few extra ones do not justify compaction.
_FOLDER_BYTES, _SPARE_FOLDERS = 1 << 20, 64


def read_matching_rows(
    table: SavedTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table's rows that match ``batch_df`` on ``keys``, reading only the affected partitions."""
    return table.standing(
        filter_by_keys(table.entries(table.parts_of(batch_df)), batch_df, keys)
    )


def upsert_delivery(
    table: SavedTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    **notes: Any,
) -> SavedTable:
    """Upsert ``batch_df`` on ``keys``, applying ``combine`` to the union of the matching rows and the batch."""
    if not table.exists:
        return apply_revision(table, None, combine(batch_df), **notes)
    existing_df = stage(read_matching_rows(table, batch_df, keys), "before")
    return apply_revision(
        table, existing_df, combine(union_all(existing_df, batch_df)), **notes
    )


def apply_revision(
    table: SavedTable, before: DataFrame | None, after: DataFrame, **notes: Any
) -> SavedTable:
    """Replace the rows in ``before`` with those in ``after``, or overwrite the whole table if ``before`` is None.

    The table is compacted once revisions have doubled its read cost. This keeps amortized write amplification
    constant, regardless of table size.
    """
    inserts_df = after.selectExpr("*", f"1 AS {WEIGHT_COLUMN}")
    if before is None:
        return table.replace(inserts_df, **notes)
    changes_df = inserts_df.unionByName(
        before.selectExpr("*", f"-1 AS {WEIGHT_COLUMN}")
    )
    stored_df = table.entries()
    read_cost = estimate_input_bytes(stored_df) + _FOLDER_BYTES * len(table.folders())
    compact_cost = table.notes.get("compact_cost", read_cost)
    if read_cost > 2 * compact_cost + _FOLDER_BYTES * _SPARE_FOLDERS:
        return table.replace(
            cancel_retractions(changes_df.unionByName(stored_df)), **notes
        )
    return table.append(
        cancel_retractions(changes_df), compact_cost=compact_cost, **notes
    )
