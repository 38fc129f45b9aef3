"""Workload metrics for the two tiers of order review: branch and head office."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns
from branchlens.functions.values import trunc_to_month, seconds_between
from branchlens.operators.orders import filter_by_entry_period, standing_orders
from branchlens.operators.ranking import OrderedGroups
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import Source, open_tables


def _read_ytd_orders(spark: SparkSession, source: Source, as_of: datetime) -> DataFrame:
    return filter_by_entry_period(
        standing_orders(open_tables(spark, source)["order_reviews"]),
        Period.year_to_date(as_of),
    )


def reviewer_workload(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each first-tier approver's monthly order count, rejection count and hours from entry to decision.

    A decision dated before order entry counts as ``backdated`` and has a null wait time. The median is exact, and is
    computed from row numbers because Spark's built-in would collect all of a busy approver's wait times in one task.
    """
    group_keys = ["tier1_user_id", "entry_month"]
    wait_hours = (
        f"CAST({seconds_between('order_entry_date', 'tier1_date')} AS DOUBLE) / 3600"
    )
    decisions = (
        _read_ytd_orders(spark, source, as_of)
        .filter("tier1_user_id IS NOT NULL")
        .selectExpr(
            "tier1_user_id",
            f"{trunc_to_month('order_entry_date')} AS entry_month",
            "order_id",
            "tier1_action = 'REJECT' AS rejected",
            "tier1_date < order_entry_date AS backdated",
            f"IF(tier1_date >= order_entry_date, {wait_hours}, NULL) AS hours",
        )
    )
    partition_keys = [*group_keys, "isnull(hours)"]
    ranked = OrderedGroups(decisions, partition_keys, ["hours", "order_id"]).numbered(
        "place", {"waits": partition_keys}
    )
    return ranked.groupBy(*group_keys).agg(
        *to_columns(
            "count(*) AS order_count",
            "count_if(rejected) AS rejected",
            "count_if(backdated) AS backdated",
            "avg(hours) FILTER (WHERE 2 * place BETWEEN waits AND waits + 2) AS median_hours",
            "max(hours) AS max_hours",
        )
    )


def escalation_report(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count each branch's orders that were escalated to head office, are pending there, or had their approval overturned."""
    is_escalated = "tier2_user_id IS NOT NULL"
    is_undecided = f"{is_escalated} AND coalesce(tier2_action, '') = ''"
    return (
        _read_ytd_orders(spark, source, as_of)
        .filter("branch_code IS NOT NULL")
        .groupBy("branch_code")
        .agg(
            *to_columns(
                "count(*) AS order_count",
                f"count_if({is_escalated}) AS escalated",
                f"count_if({is_undecided}) AS undecided",
                f"count_if({is_escalated} AND tier1_action = 'ACCEPT' AND tier2_action = 'REJECT') AS overturned",
                f"count_if({is_escalated}) / count(*) AS escalation_rate",
                f"min(order_entry_date) FILTER (WHERE {is_undecided}) AS oldest_undecided",
            )
        )
    )
