"""Jobs that load trades and maintain their monthly totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null, case_when, literal
from branchlens.functions.values import money_total, trunc_to_month
from branchlens.operators.changes import (
    find_changed_months,
    in_months_sql,
    compute_month_digests,
)
from branchlens.operators.joins import join_lookup, union_all
from branchlens.operators.ranking import first_per_group
from branchlens.period import DEFAULT_AS_OF, add_months
from branchlens.sources.extracts import CORRUPT_RECORD_COLUMN, read_extract_stream
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.streams import run_foreach_batch
from branchlens.sources.tables import DealerTables, Source, open_tables

# Referential integrity checks in evaluation order: reject reason -> (referenced table, foreign key).
_REQUIRED_REFERENCES = {
    "NO_BRANCH": ("branches", "branch_id"),
    "NO_CLIENT": ("investors", "client_id"),
    "NO_PLAN": ("plans", "plan_id"),
    "NO_VARIANT": ("fund_variants", "variant_id"),
}


def with_reject_reason(df: DataFrame, tables: DealerTables) -> DataFrame:
    """Add a ``reject_reason`` column with the first check that each extract row fails, or null if the row is valid."""
    joined = df
    for table, key in _REQUIRED_REFERENCES.values():
        joined = join_lookup(
            joined, tables[table].selectExpr(key, f"TRUE AS in_{table}"), key, "left"
        )
    reason = case_when(
        {
            "UNREADABLE": f"{CORRUPT_RECORD_COLUMN} IS NOT NULL",
            "NO_TRADE_ID": "trade_id IS NULL",
            "NO_TRADE_DATE": "trade_date IS NULL",
            "NO_NET_AMOUNT": "net_amount IS NULL",
            **{
                reason: f"in_{table} IS NULL"
                for reason, (table, _) in _REQUIRED_REFERENCES.items()
            },
        }
    )
    return joined.selectExpr(*df.columns, f"{reason} AS reject_reason")


def load_trade_extracts(
    spark: SparkSession,
    source: Source,
    *,
    extracts: str,
    percent_encoded: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load new CSV trade extracts into a table partitioned by trade month, and quarantine invalid rows.

    A checkpoint tracks the processed files in the ``extracts`` folder, so a rerun reads only new ones. Trades are
    deduplicated by ``trade_id``, so a file redelivered under another name adds nothing. An invalid header blocks the
    load until that file is corrected. Returns one row per trade: the loaded row if there is one, otherwise the latest
    rejected row with its ``reject_reason``.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/trade_load"
    target = SavedTable(spark, f"{folder}/trades", Split.by_month("trade_date"))
    quarantine = SavedTable(spark, f"{folder}/quarantine")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked = stage(with_reject_reason(batch_df, tables), "extract")
        valid = checked.filter("reject_reason IS NULL").selectExpr(
            *TABLE_SCHEMAS["trades"]
        )
        if target.exists:
            # IDs increase over time, so filtering on the batch's ID range lets the scan skip nearly all existing rows.
            min_id, max_id = map(
                literal, valid.selectExpr("min(trade_id)", "max(trade_id)").first()
            )
            valid = valid.join(
                target.read().filter(f"trade_id BETWEEN {min_id} AND {max_id}"),
                "trade_id",
                "left_anti",
            )
        target.append(
            first_per_group(valid, ["trade_id"], list(TABLE_SCHEMAS["trades"])),
            batch_id=batch_id,
        )
        rejected = checked.filter("reject_reason IS NOT NULL")
        rejected = (
            rejected.subtract(quarantine.read().drop("batch_id"))
            if quarantine.exists
            else rejected.distinct()
        )
        quarantine.append(
            rejected.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id=batch_id
        )

    run_foreach_batch(
        read_extract_stream(spark, "trades", extracts, percent_encoded),
        folder,
        load_batch,
    )
    unresolved = (
        quarantine.read()
        .filter("trade_id IS NOT NULL")
        .join(target.read(), "trade_id", "left_anti")
    )
    last_rejected = first_per_group(
        unresolved,
        ["trade_id"],
        ["batch_id DESC", *TABLE_SCHEMAS["trades"], "reject_reason"],
    )
    all_trades = union_all(
        target.read(), last_rejected, quarantine.read().filter("trade_id IS NULL")
    )
    return all_trades.selectExpr(*TABLE_SCHEMAS["trades"], "reject_reason")


def month_totals(trades: DataFrame) -> DataFrame:
    """Return the trade count and total gross amount per month and branch."""
    valid_trades = trades.filter(all_not_null("trade_date", "branch_id"))
    by_month = valid_trades.groupBy(
        *to_columns(f"{trunc_to_month('trade_date')} AS trade_month", "branch_id")
    )
    return by_month.agg(
        *to_columns(
            "count(*) AS trade_count", f"{money_total('gross_amount')} AS gross_total"
        )
    )


def trade_month_refresh(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Refresh the saved monthly trade totals per branch, rewriting only the months whose trades have changed.

    A digest of each month's trades is committed together with its totals. Any month whose digest differs is recomputed,
    so the result matches a full rebuild even after a restart, whether the source was appended to, rewritten or updated
    in place. Duplicate trades count once. The initial load covers trades entered more than a month before ``as_of``,
    and ``added_count`` is the increase in trade count since that load.
    """
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/trade_month_totals",
        Split("month", "trade_month"),
    )
    trades = (
        open_tables(spark, source)
        .reopened()["trades"]
        .filter(all_not_null("trade_date", "branch_id"))
    )
    trades = trades.selectExpr(
        "trade_id", "trade_date", "branch_id", "entry_date", "gross_amount"
    )
    if "digests" not in table.notes:
        _refresh_totals(
            table,
            trades.filter(
                f"(entry_date >= {literal(add_months(as_of, -1))}) IS NOT TRUE"
            ),
        )
    _refresh_totals(table, trades)
    added_count_sql = "greatest(trade_count - first_count, 0) AS added_count"
    return table.read().selectExpr(
        "trade_month", "branch_id", "trade_count", added_count_sql, "gross_total"
    )


def _refresh_totals(table: SavedTable, trades: DataFrame) -> None:
    """Recompute the totals of months whose digest has changed, preserving ``first_count`` from the initial load."""
    digests = compute_month_digests(trades, "trade_date")
    months = None
    if "digests" in table.notes and not (
        months := find_changed_months(table.notes["digests"], digests)
    ):
        return
    changed = trades.filter(in_months_sql("trade_date", months)) if months else trades
    totals = month_totals(
        changed.filter("trade_id IS NOT NULL")
        .distinct()
        .union(changed.filter("trade_id IS NULL"))
    )
    if months:
        initial_counts = table.read(months).select(
            "trade_month", "branch_id", "first_count"
        )
        totals = join_lookup(
            totals, initial_counts, ["trade_month", "branch_id"], "left"
        ).fillna({"first_count": 0})
    else:
        totals = totals.selectExpr("*", "trade_count AS first_count")
    table.replace(
        totals,
        months,
        digests=digests,
        entered_until=trades.selectExpr("max(entry_date)").first()[0],
    )
