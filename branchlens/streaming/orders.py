"""Streaming jobs over order reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null, case_when, literal
from branchlens.operators.joins import join_lookup, union_all
from branchlens.operators.orders import standing_orders
from branchlens.period import DEFAULT_AS_OF
from branchlens.sources.revisions import upsert_delivery, read_matching_rows
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.streams import has_batch, run_foreach_batch
from branchlens.sources.tables import Source, open_tables

_PARTITION_BY_ORDER = Split.by_id("order_id")
_REVIEW_STATUS = case_when(
    {"HEAD_OFFICE": "tier2_user_id IS NOT NULL", "BRANCH": "tier1_user_id IS NOT NULL"},
    otherwise="PENDING",
)


def stream_order_state(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one review status per order from its current and archived versions, which may arrive out of order.

    An incoming version replaces the stored one only if it ranks higher, and each batch writes only changed orders.
    Rows with a null order id are written to a quarantine table.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    states_table = SavedTable(spark, f"{folder}/order_states", _PARTITION_BY_ORDER)
    quarantine_table = SavedTable(spark, f"{folder}/order_states_quarantine")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(quarantine_table, batch_id):
            quarantine_table.append(
                batch_df.filter("order_id IS NULL"), batch_id=batch_id
            )
        if not has_batch(states_table, batch_id):
            upsert_delivery(
                states_table,
                batch_df.filter("order_id IS NOT NULL"),
                ["order_id"],
                standing_orders,
                batch_id=batch_id,
            )

    versions_df = tables.stream("order_reviews", files_per_batch).selectExpr(
        "order_id",
        "archived",
        "snapshot_id",
        "review_id",
        "branch_code",
        "order_entry_date",
        "tier1_user_id",
        "tier2_user_id",
        f"{_REVIEW_STATUS} AS review_status",
    )
    run_foreach_batch(
        versions_df, states_table.location, upsert_batch, every, tables.check_arrivals
    )
    return states_table.read()


def stream_overdue_reviews(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 48,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the trade and review streams, and report trades whose order had no branch review by the deadline.

    The job maintains two tables: each order's first review, and the trades still without an on-time review. A first
    review can only move earlier, so a cleared trade stays cleared, and a late-arriving review can also clear one. The
    result is the uncleared trades that were due before ``as_of``.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    first_reviews_table = SavedTable(
        spark, f"{folder}/first_reviews", _PARTITION_BY_ORDER
    )
    overdue_table = SavedTable(spark, f"{folder}/overdue_trades", _PARTITION_BY_ORDER)
    trades_df = (
        tables.stream("trades", files_per_batch)
        .filter(all_not_null("order_id", "entry_date"))
        .selectExpr(
            "trade_id",
            "order_id",
            "branch_id",
            "entry_date",
            f"entry_date + INTERVAL {hours} HOURS AS due_at",
        )
    )
    reviews_df = (
        tables.stream("order_reviews", files_per_batch)
        .filter(all_not_null("order_id", "tier1_user_id", "tier1_date"))
        .selectExpr("order_id", "tier1_date AS first_review")
    )

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_overdue(df: DataFrame) -> DataFrame:
            pending_df = df.filter("trade_id IS NOT NULL").drop("first_review")
            first_reviews_df = stage(
                read_matching_rows(first_reviews_table, batch_df, ["order_id"]),
                "first-reviews",
            )
            joined_df = join_lookup(pending_df, first_reviews_df, "order_id", "left")
            return joined_df.filter("(first_review <= due_at) IS NOT TRUE").selectExpr(
                *batch_df.columns
            )

        if not has_batch(first_reviews_table, batch_id):
            new_reviews_df = batch_df.filter("first_review IS NOT NULL").selectExpr(
                *reviews_df.columns
            )
            upsert_delivery(
                first_reviews_table,
                new_reviews_df,
                ["order_id"],
                _get_earliest_reviews,
                batch_id=batch_id,
            )
        if not has_batch(overdue_table, batch_id):
            upsert_delivery(
                overdue_table, batch_df, ["order_id"], filter_overdue, batch_id=batch_id
            )

    run_foreach_batch(
        union_all(trades_df, reviews_df),
        overdue_table.location,
        reconcile_batch,
        every,
        tables.check_arrivals,
    )
    return overdue_table.read().filter(f"due_at < {literal(as_of)}")


def _get_earliest_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        *to_columns("min(first_review) AS first_review")
    )
