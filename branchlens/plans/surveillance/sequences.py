"""Detect events that are suspicious only when they occur close together. These jobs avoid per-client self-joins."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import all_of, to_columns, literal, is_in
from branchlens.functions.trading import IS_PURCHASE, IS_REDEMPTION
from branchlens.functions.values import day_of, round_to_cents, money_sum
from branchlens.operators.history import join_recent_change, get_latest_per_day
from branchlens.operators.joins import join_lookup
from branchlens.operators.kyc import get_period_changes
from branchlens.operators.population import trades_of_year
from branchlens.operators.ranking import OrderedGroups
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import DealerTables, Source, open_tables


def split_purchases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    threshold: float = codes.SUPERVISED_AMOUNT,
    days: int = 7,
) -> DataFrame:
    """Find clients whose purchases are each below ``threshold`` but together reach it in a rolling ``days`` window.

    Returns one row per client and year-to-date purchase day on which such a window ends. Windows may overlap.
    """
    period = Period.year_to_date(as_of)
    is_small_purchase = all_of(
        IS_PURCHASE,
        f"client_id IS NOT NULL AND gross_amount > 0 AND gross_amount < {literal(threshold)}",
    )
    # The window runs over daily totals, so each client's partition holds at most about a year of rows.
    rolling_window = f"OVER (PARTITION BY client_id ORDER BY unix_date(end_day) RANGE {days - 1} PRECEDING)"
    return (
        open_tables(spark, source)
        .during("trades", Period(period.start - timedelta(days=days - 1), period.end))
        .filter(is_small_purchase)
        .groupBy("client_id", *to_columns(f"{day_of('trade_date')} AS end_day"))
        .agg(
            *to_columns(
                "count(*) AS purchases", f"{money_sum('gross_amount')} AS gross"
            )
        )
        .selectExpr(
            "client_id",
            "end_day",
            f"sum(purchases) {rolling_window} AS purchase_count",
            f"{round_to_cents(f'sum(gross) {rolling_window}')} AS gross_total",
        )
        .filter(
            f"end_day >= {literal(period.start.date())} AND gross_total >= {literal(threshold)}"
        )
    )


def redeem_and_rebuy(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Match redemptions with a deferred charge to the plan's next purchase within ``days``, a sign of churning.

    Each plan's trades are sorted by descending date, so the preceding purchase in sort order is the next one in time.
    """
    period = Period.year_to_date(as_of)
    is_charged_redemption = all_of(
        IS_REDEMPTION, "deferred_charge > 0", period.contains("trade_date")
    )
    columns = ("trade_id", "plan_id", "trade_date", "gross_amount", "deferred_charge")
    trades = open_tables(spark, source).during(
        "trades", Period(period.start, period.end + timedelta(days=days))
    )
    trades = trades.filter(
        f"plan_id IS NOT NULL AND ({is_charged_redemption} OR {IS_PURCHASE})"
    )
    trades_by_plan = OrderedGroups(
        trades.selectExpr(*columns, f"{IS_PURCHASE} AS purchase"),
        keys=["plan_id"],
        order=["trade_date DESC", "purchase DESC", "trade_id DESC"],
    )
    return (
        trades_by_plan.with_previous(
            "IF(purchase, struct(trade_id, trade_date, gross_amount), NULL)", "rebuy"
        )
        .filter(
            f"NOT purchase AND rebuy.trade_date <= trade_date + INTERVAL {days} DAYS"
        )
        .selectExpr(
            *columns,
            "rebuy.trade_id AS rebuy_trade_id",
            "rebuy.trade_date AS rebuy_date",
            "rebuy.gross_amount AS rebuy_amount",
        )
    )


def bank_change_before_redemption(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    threshold: float = codes.SUPERVISED_AMOUNT,
    days: int = 30,
) -> DataFrame:
    """Find large redemptions made on the day the client's bank details changed, or up to ``days`` later."""
    tables = open_tables(spark, source)
    redemptions = trades_of_year(tables, as_of).filter(
        f"{IS_REDEMPTION} AND gross_amount >= {literal(threshold)}"
    )
    bank_changes = _get_changes_with_lookback(tables, as_of, days).filter(
        f"table_name = {literal(codes.BANK_TABLE)} AND field_name = {literal(codes.BANK_FIELD)}"
    )
    return join_recent_change(
        redemptions, get_latest_per_day(bank_changes, "client_id"), "client_id", days
    ).selectExpr(
        "trade_id",
        "client_id",
        "trade_date",
        "gross_amount",
        "event_id",
        "changed_at",
        "days_before",
    )


def profile_change_before_purchase(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 14,
) -> DataFrame:
    """Find higher-risk purchases made up to ``days`` after a plan profile change, possibly made to justify them.

    Profile entries made on the day the plan was opened do not count as changes.
    """
    tables = open_tables(spark, source)
    higher_risk_funds = tables["fund_variants"].filter(
        is_in("risk_code", codes.HIGHER_RISK_CODES)
    )
    purchases = join_lookup(
        trades_of_year(tables, as_of).filter(IS_PURCHASE),
        higher_risk_funds,
        "variant_id",
    )
    profile_changes = _get_changes_with_lookback(tables, as_of, days).filter(
        f"table_name = {literal(codes.PLAN_PROFILE_TABLE)}"
    )
    daily_changes = (
        get_latest_per_day(profile_changes, "plan_id")
        .join(tables["plans"], "plan_id")
        .filter(f"NOT {day_of('changed_at')} <=> {day_of('plan_setup')}")
    )
    return join_recent_change(purchases, daily_changes, "plan_id", days).selectExpr(
        "trade_id",
        "plan_id",
        "trade_date",
        "gross_amount",
        "risk_code",
        "event_id",
        "changed_at",
        "days_before",
    )


def _get_changes_with_lookback(
    tables: DealerTables, as_of: datetime, days: int
) -> DataFrame:
    """Return KYC changes from ``days`` before the start of the year through the end of the ``as_of`` day."""
    end_of_day = datetime.combine(as_of.date(), time()) + timedelta(days=1)
    lookback_period = Period(
        Period.year_to_date(as_of).start - timedelta(days=days), end_of_day
    )
    return get_period_changes(tables, lookback_period)
