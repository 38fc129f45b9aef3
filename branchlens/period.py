"""Review periods."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime

from branchlens.functions.sql import literal

# Cutoff of the current review cycle. Jobs never read the system clock, so every run is reproducible.
DEFAULT_AS_OF = datetime(2026, 10, 1)


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add whole months, preserving the time of day and clamping to the last day of a shorter month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    return timestamp.replace(
        year=year,
        month=month + 1,
        day=min(timestamp.day, monthrange(year, month + 1)[1]),
    )


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of timezone-naive timestamps."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "The back office keeps times without a zone; give the period without one too."
            )
        if self.start > self.end:
            raise ValueError(
                f"The period starts at {self.start}, after its end at {self.end}."
            )

    @classmethod
    def year_to_date(cls, as_of: datetime) -> Period:
        """Return the period from 1 January of the same year up to ``as_of``."""
        return cls(datetime(as_of.year, 1, 1), as_of)

    @classmethod
    def rolling_year(cls, as_of: datetime) -> Period:
        """Return the twelve months ending at ``as_of``."""
        return cls(add_months(as_of, -12), as_of)

    def contains(self, column: str) -> str:
        """Return a SQL range predicate on the bare column, to allow predicate pushdown. Null for a null timestamp."""
        return f"({column} >= {literal(self.start)} AND {column} < {literal(self.end)})"

    def months(self) -> list[date]:
        """Return the first day of every month that the period overlaps."""
        months = []
        month = datetime(self.start.year, self.start.month, 1)
        while month < self.end:
            months.append(month.date())
            month = add_months(month, 1)
        return months
