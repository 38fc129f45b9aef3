"""Job that maintains the authoritative review row of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, case_when
from branchlens.functions.trading import get_order_source
from branchlens.operators.orders import VERSION_KEY
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source, open_tables

_MERGE_ACTION = case_when(
    {"KEPT": "NOT archived", "REPLACED": "seen_current"}, otherwise="INSERTED"
)


def merge_order_versions(orders: SavedTable, reviews: DataFrame) -> SavedTable:
    """Upsert review rows from the current or archive store into the saved order table. The merge is idempotent."""
    versions = reviews.filter("order_id IS NOT NULL").selectExpr(
        "*", "NOT archived AS seen_current"
    )
    return orders.merge(versions, _get_latest_versions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's highest version by ``VERSION_KEY``, and whether any version came from the current store."""
    other_columns = [
        column
        for column in TABLE_SCHEMAS["order_reviews"]
        if column not in ("order_id", *VERSION_KEY)
    ]
    merged = versions.groupBy("order_id").agg(
        *to_columns(
            f"max(struct({', '.join([*VERSION_KEY, *other_columns])})) AS top",
            "bool_or(seen_current) AS seen_current",
        )
    )
    return merged.selectExpr("order_id", "top.*", "seen_current")


def order_archive_merge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save the current orders and merge the archive into them, leaving one authoritative review row per order.

    An archived row takes precedence over a current row, even a newer one. Rows with a null ``order_id`` are appended
    to a quarantine table, unless already present.
    """
    reviews = open_tables(spark, source)["order_reviews"]
    folder = resolve_output_folder(spark, output)
    orders = SavedTable(spark, f"{folder}/orders", Split.by_id("order_id"))
    quarantine = SavedTable(spark, f"{folder}/orders_quarantine")
    null_key_rows = reviews.filter("order_id IS NULL")
    quarantine.append(
        null_key_rows.exceptAll(quarantine.read())
        if quarantine.exists
        else null_key_rows
    )
    merge_order_versions(orders, reviews.filter("NOT archived"))
    merge_order_versions(orders, reviews.filter("archived"))
    return orders.read().selectExpr(
        "order_id",
        f"{get_order_source()} AS order_source",
        f"{_MERGE_ACTION} AS merge_action",
        "review_id",
        "snapshot_id",
        "branch_code",
        "order_type",
        "order_amount",
        "order_trade_date",
        "order_entry_date",
        "tier1_user_id",
        "tier1_primary",
        "tier1_action",
        "tier1_date",
        "tier2_user_id",
        "tier2_action",
        "tier2_date",
    )
