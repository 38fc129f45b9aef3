"""Partition pruning for tables partitioned by year, month or day, so that a review scans only its own period.

A partition column's name identifies the source date column and the granularity: ``trade_year``, ``trade_month`` or
``trade_day`` for ``trade_date``, and likewise for the other dates. Its value is either self-contained, as in
``trade_month=2026-03`` and ``trade_month=2026-03-01``, or relative to its parent partitions, as in
``trade_year=2026/trade_month=3``. A date column may also be a partition column itself. Each row is assumed to be in
the correct partition for its date.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from branchlens.functions.sql import literal
from branchlens.period import Period

# Partition column prefix for each date column.
PARTITION_PREFIXES = {
    "trade_date": "trade",
    "settlement_date": "settlement",
    "entry_date": "entry",
    "order_entry_date": "entry",
    "changed_at": "change",
    "balance_date": "balance",
}

# Accepted formats for self-contained year, month and day values. A day may be followed by a time.
_PARTITION_VALUE_PATTERNS = {
    "year": r"^\d{4}(-0?1-0?1)?$",
    "month": r"^\d{4}-\d\d?(-0?1)?$",
    "day": r"^\d{4}-\d\d?-\d\d?(?= |$)",
}


@dataclass(frozen=True)
class DatePartitioning:
    """Nested date partitions: ``labels`` are the partition columns and ``unit`` is the innermost one's granularity."""

    labels: tuple[str, ...]
    unit: str

    @classmethod
    def among(
        cls, partition_columns: Collection[str], date_column: str
    ) -> DatePartitioning | None:
        """Infer the partitioning on ``date_column`` from a table's partition columns, or return None if it has none."""
        unit_by_column = {
            f"{PARTITION_PREFIXES[date_column]}_{unit}": unit
            for unit in _PARTITION_VALUE_PATTERNS
        } | {date_column: "day"}
        matched_columns = tuple(
            column for column in unit_by_column if column in partition_columns
        )
        return (
            cls(matched_columns, unit_by_column[matched_columns[-1]])
            if matched_columns
            else None
        )

    @property
    def holds_dates(self) -> str:
        """SQL predicate that excludes the null-date partition."""
        return f"{self.labels[-1]} IS NOT NULL"

    @property
    def first_day(self) -> str:
        """SQL expression for a partition's start date; null if the partition value cannot be parsed."""
        value_exprs = (
            f"concat_ws('-', {', '.join(self.labels[level:])})"
            for level in range(len(self.labels))
        )
        date_exprs = (
            f"try_cast(regexp_substr({expr}, {literal(_PARTITION_VALUE_PATTERNS[self.unit])}) AS DATE)"
            for expr in value_exprs
        )
        return f"coalesce({', '.join(date_exprs)})"

    def overlapping(self, period: Period) -> str:
        """Build a SQL filter for the partitions that overlap ``period``. Those with unparseable values are kept."""
        partition_start = f"CAST({self.first_day} AS TIMESTAMP_NTZ)"
        overlaps = f"{partition_start} < {literal(period.end)} AND {partition_start} + INTERVAL 1 {self.unit} > {literal(period.start)}"
        return f"{self.holds_dates} AND ({overlaps}) IS NOT FALSE"
