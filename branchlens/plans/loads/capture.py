"""Change data capture (CDC) for tables updated in place, where file names and entry times cannot identify changes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.functions.values import trunc_to_month
from branchlens.operators.changes import (
    INSERTED,
    UNCHANGED,
    AmbiguousKeyError,
    to_keyed_struct,
    find_changed_months,
    in_months_sql,
    compute_month_digests,
    deduplicate_by_key,
    diff_rows,
    with_change_operation,
)
from branchlens.operators.joins import join_lookup, union_all
from branchlens.plans.loads.trades import month_totals
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables

Summarizer = Callable[[DataFrame], DataFrame]


class ChangeCapture:
    """Maintains a month-partitioned ``copy`` of a table, a change ``log`` by refresh, and monthly ``totals``.

    The initial load is refresh 0 and is not logged. Every later refresh that detects a change writes the log first,
    applies it to the copy, and then updates the totals from the copy, tagging each with the refresh number. After an
    interruption, the next run completes that refresh from the log, regardless of the current state of the source, so
    no change is lost or logged twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        date_column: str,
        summarise: Summarizer,
        month_column: str,
    ) -> None:
        """``summarise`` aggregates rows into monthly totals, with the first day of each month in ``month_column``."""
        self.key = key
        self.dated_by = date_column
        self.summarise = summarise
        self.copy = SavedTable(spark, f"{folder}/copy", Split.by_month(date_column))
        self.log = SavedTable(spark, f"{folder}/log", Split("number", "refresh"))
        self.totals = SavedTable(
            spark, f"{folder}/totals", Split("month", month_column)
        )

    def refresh(self, source: DataFrame) -> DataFrame:
        """Sync all three tables with ``source``, rewriting only the months whose content has changed.

        Returns each key present in the last completed refresh or in this one, with its ``old`` and ``new`` row, its
        ``change`` and its ``changed_columns``. If a key has conflicting rows, raises ``AmbiguousKeyError`` before
        writing any data from ``source``.
        """
        last_completed = self.totals.notes.get("refresh")
        if self.copy.exists:
            self._finish()
            self._log_changes(source)
        else:
            self.copy.replace(
                deduplicate_by_key(source, self.key), refresh=0, months=None
            )
        self._finish()
        return self._compared_with(last_completed)

    def _log_changes(self, source: DataFrame) -> None:
        candidate_months = find_changed_months(
            self.totals.notes["digests"], compute_month_digests(source, self.dated_by)
        )
        if not candidate_months:
            return
        before = self.copy.read(candidate_months)
        after = source.filter(in_months_sql(self.dated_by, candidate_months))
        changes = stage(diff_rows(before, after, self.key), "changes")
        self._refuse_known_keys(
            changes.filter("old IS NULL"), set(self.copy.parts) - set(candidate_months)
        )
        # Duplicate rows alter a month's digest without changing its data, so take the months from the diff.
        changed_rows = (
            changes.selectExpr("explode(array(old, new)) AS row")
            .filter("row IS NOT NULL")
            .select("row.*")
        )
        if months := self.copy.parts_of(changed_rows):
            refresh_id = self.copy.notes["refresh"] + 1
            entries = with_change_operation(changes).selectExpr(
                f"{refresh_id} AS refresh", "*"
            )
            self.log.replace(
                entries, [refresh_id], refresh=refresh_id, months=sorted(months)
            )

    def _refuse_known_keys(
        self, inserted: DataFrame, unchanged_months: Iterable[str]
    ) -> None:
        """Raise ``AmbiguousKeyError`` if an inserted key already exists in an unchanged month.

        Keys increase over time, so filtering on the minimum inserted key lets the scan skip most rows.
        """
        (min_key,) = inserted.selectExpr(f"min({self.key})").first()
        existing_keys = (
            self.copy.read(unchanged_months)
            .select(self.key)
            .filter(f"{self.key} >= {literal(min_key)}")
        )
        if duplicate := join_lookup(
            existing_keys, inserted, self.key, "left_semi"
        ).first():
            raise AmbiguousKeyError(self.key, duplicate[self.key])

    def _finish(self) -> None:
        """Apply the latest logged refresh to the copy and the totals, if not already applied."""
        if self.log.notes.get("refresh", 0) > self.copy.notes["refresh"]:
            changes, months = (
                self.log.read([self.log.notes["refresh"]]),
                self.log.notes["months"],
            )
            unchanged = join_lookup(
                self.copy.read(months), changes.select(self.key), self.key, "left_anti"
            )
            upserts = changes.filter("new IS NOT NULL").select("new.*")
            self.copy.replace(upserts.unionByName(unchanged), months, **self.log.notes)
        if self.totals.notes.get("refresh") != self.copy.notes["refresh"]:
            months, saved_digests = self.copy.notes["months"], self.totals.notes.get(
                "digests", {}
            )
            df = self.copy.read(months)
            digests = {
                month: digest
                for month, digest in saved_digests.items()
                if month not in months
            }
            digests |= compute_month_digests(df, self.dated_by)
            self.totals.replace(
                self.summarise(df), months, digests=digests, **self.copy.notes
            )

    def _compared_with(self, refresh_id: int | None) -> DataFrame:
        """Diff the copy against its state after ``refresh_id``, or against an empty table if that is None."""
        df = to_keyed_struct(self.copy.read(), self.key, "new")
        old_sql, change_type = (
            ("IF(FALSE, new, NULL)", INSERTED)
            if refresh_id is None
            else ("new", UNCHANGED)
        )
        df = df.selectExpr(
            "*",
            f"{old_sql} AS old",
            f"'{change_type}' AS change",
            "string(NULL) AS changed_columns",
        )
        if refresh_id in (None, self.copy.notes["refresh"]):
            return df
        entries_by_key = self.log.read(
            range(refresh_id + 1, self.copy.notes["refresh"] + 1)
        ).groupBy(self.key)
        net_changes = entries_by_key.agg(
            *to_columns("min_by(old, refresh) AS old", "max_by(new, refresh) AS new")
        )
        changed = with_change_operation(
            net_changes.filter("old IS NOT NULL OR new IS NOT NULL")
        )
        return union_all(join_lookup(df, net_changes, self.key, "left_anti"), changed)


def capture_trade_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Refresh a saved copy of the trades, and log the inserts, updates and deletes since the last refresh.

    The source may be one file or a folder, and may have been appended to, rewritten or updated in place: changes are
    detected from row content alone, and duplicate rows count once. The copy, the change log with old and new values,
    and monthly branch totals are saved in ``<output>/trade_capture``. Returns every trade in the previous or current
    state with its change type.
    """
    folder = f"{resolve_output_folder(spark, output)}/trade_capture"
    capture = ChangeCapture(
        spark, folder, "trade_id", "trade_date", month_totals, "trade_month"
    )
    return capture.refresh(
        open_tables(spark, source).reopened().raw("trades")
    ).selectExpr(
        "trade_id",
        "change",
        "changed_columns",
        f"{trunc_to_month('old.trade_date')} AS old_month",
        f"{trunc_to_month('new.trade_date')} AS new_month",
        "old.gross_amount AS old_gross",
        "new.gross_amount AS new_gross",
    )
