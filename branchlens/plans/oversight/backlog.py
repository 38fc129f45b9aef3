"""End-of-day backlog of orders awaiting review."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.functions.values import day_of, round_to_cents, money_sum
from branchlens.operators.orders import standing_orders
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import Source, open_tables

_QUEUE_KEYS = "branch_code, tier"
_DAYS_PER_WEEK = 7


def build_wait_intervals(orders: DataFrame) -> DataFrame:
    """Return each order's wait interval (``began``, ``ended``) for branch review and, if escalated, head-office review."""
    entry_day, tier1_day, tier2_day = map(
        day_of, ("order_entry_date", "tier1_date", "tier2_date")
    )
    unpivot_expr = f"stack(2, 1, {entry_day}, {tier1_day}, 2, IF(tier2_user_id IS NULL, NULL, {tier1_day}), {tier2_day})"
    intervals = orders.selectExpr(
        "branch_code", "order_amount", f"{unpivot_expr} AS (tier, began, ended)"
    )
    return intervals.filter("began IS NOT NULL")


def compute_daily_backlog(
    intervals: DataFrame, start_day: date, end_day: date
) -> DataFrame:
    """Compute the daily backlog per branch and tier from ``start_day`` (inclusive) to ``end_day`` (exclusive).

    Intervals are not exploded into one row per day. Each emits up to three delta events: when it opens, exceeds a week
    in age and closes. The deltas are pre-aggregated by day, so the running totals process at most one row per day for
    each branch and tier, regardless of backlog size.
    """
    clipped = intervals.selectExpr(
        "*",
        f"greatest(began, {literal(start_day)}) AS opens",
        f"least(ended, {literal(end_day)}) AS closes",
    ).filter("opens < closes")
    over_week_day = f"greatest(began + {_DAYS_PER_WEEK + 1}, opens)"
    events_expr = f"stack(3, opens, 1, 0, least({over_week_day}, closes), 0, 1, closes, -1, -1) AS (day, opened, aged)"
    events_by_day = clipped.selectExpr("*", events_expr).groupBy(
        "branch_code", "tier", "day"
    )
    daily_deltas = events_by_day.agg(
        *to_columns(
            "sum(opened) AS opened",
            f"{money_sum('(opened * order_amount)')} AS amount",
            "sum(aged) AS aged",
            "min(began) FILTER (WHERE opened < 0) AS oldest_closing",
        )
    )
    running_window = f"OVER (PARTITION BY {_QUEUE_KEYS} ORDER BY day)"
    later_days_window = f"OVER (PARTITION BY {_QUEUE_KEYS} ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals = daily_deltas.selectExpr(
        "*",
        f"lead(day) {running_window} AS next_day",
        f"sum(opened) {running_window} AS open_orders",
        f"coalesce({round_to_cents(f'sum(amount) {running_window}')}, 0D) AS open_amount",
        f"sum(aged) {running_window} AS over_week",
        # If any interval is open, the earliest-starting interval among those that close later must also be open.
        f"min(oldest_closing) {later_days_window} AS oldest",
    )
    daily_backlog = running_totals.filter("open_orders > 0").selectExpr(
        "*", "explode(sequence(day, next_day - 1)) AS backlog_day"
    )
    metrics = (
        "open_orders",
        "open_amount",
        "over_week",
        "datediff(backlog_day, oldest) AS oldest_days",
    )
    return daily_backlog.selectExpr("branch_code", "tier", "backlog_day", *metrics)


def review_backlog_history(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild each branch's end-of-day backlog of orders awaiting branch or head-office review, year to date.

    Wait intervals include their start day and exclude their end day, so backdated and same-day decisions never count.
    A day has a row if it ended by ``as_of`` with at least one order pending, regardless of when that order was entered.
    """
    orders = standing_orders(open_tables(spark, source)["order_reviews"]).filter(
        "branch_code IS NOT NULL"
    )
    return compute_daily_backlog(
        build_wait_intervals(orders),
        Period.year_to_date(as_of).start.date(),
        as_of.date(),
    )
