"""Orders used by the approval check, under each version deduplication strategy."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.trading import get_order_source
from branchlens.plans.review import Request, TradeReview
from branchlens.sources.tables import Source

_ORDER_COLUMNS = (
    "group_code",
    "order_id",
    f"{get_order_source()} AS order_source",
    "review_id",
    "snapshot_id",
    "branch_code",
    "order_entry_date",
    "order_amount",
    "tier1_user_id",
    "tier1_primary",
)


def dedupe_orders_global(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Deduplicate each order to its standing version, then keep those entered in the period at an in-scope branch."""
    review = TradeReview.open(spark, source, **request).amended(
        approval="standing_version"
    )
    return review.orders().selectExpr(*_ORDER_COLUMNS)


def dedupe_orders_scoped(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Deduplicate the order versions entered in the period, keeping the top-ranked version per order and group."""
    review = TradeReview.open(spark, source, **request).amended(
        approval="version_in_scope"
    )
    return review.orders().selectExpr(*_ORDER_COLUMNS)
