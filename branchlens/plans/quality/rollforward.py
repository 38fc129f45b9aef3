"""Reconcile changes in plan balances with booked trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import to_columns, all_not_null, is_in
from branchlens.functions.trading import IS_REDEMPTION
from branchlens.functions.values import day_of, round_to_cents, money_sum
from branchlens.operators.joins import union_all
from branchlens.sources.tables import Source, open_tables


def plan_value_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each plan's consecutive balances with trade inflows and outflows, and report the unexplained amount.

    A plan's value on a date is the highest reported for it, and includes that day's trades. The unexplained amount
    includes market movement. Balances and trades are aggregated to one row per plan and day, which avoids a range
    join and limits skew: even the most active plan has at most one row per calendar day.
    """
    tables = open_tables(spark, source)
    balances = tables["plan_balances"].selectExpr(
        "plan_id", "balance_date AS day", "market_value"
    )
    trades = tables["trades"].selectExpr(
        "plan_id",
        f"{day_of('trade_date')} AS day",
        "TRUE AS is_trade",
        f"IF({is_in('trade_code', codes.INFLOW_CODES)}, gross_amount, NULL) AS inflow",
        f"IF({IS_REDEMPTION}, gross_amount, NULL) AS outflow",
    )
    agg_exprs = {"trade_count": "count(is_trade)"}
    agg_exprs |= {
        flow: f"coalesce({money_sum(flow)}, 0)" for flow in ("inflow", "outflow")
    }
    by_plan_day = (
        union_all(balances, trades)
        .filter(all_not_null("plan_id", "day"))
        .groupBy("plan_id", "day")
    )
    daily_totals = by_plan_day.agg(
        *to_columns(
            "max(market_value) AS value",
            *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
        )
    )

    plan_window = "OVER (PARTITION BY plan_id ORDER BY day)"
    running_totals = daily_totals.selectExpr(
        "plan_id",
        "day",
        "value",
        *(f"sum({name}) {plan_window} AS {name}" for name in agg_exprs),
    )
    balance_intervals = running_totals.filter("value IS NOT NULL").selectExpr(
        "plan_id",
        f"lag(day) {plan_window} AS from_date",
        "day AS to_date",
        f"lag(value) {plan_window} AS opening_value",
        "value AS closing_value",
        *(
            f"round({name} - lag({name}) {plan_window}, 2) AS {name}"
            for name in agg_exprs
        ),
    )
    value_change = (
        "CAST(closing_value AS DECIMAL(28, 6)) - CAST(opening_value AS DECIMAL(28, 6))"
    )
    return balance_intervals.filter("from_date IS NOT NULL").selectExpr(
        "* EXCEPT (inflow, outflow)",
        "double(inflow) AS inflow",
        "double(outflow) AS outflow",
        f"{round_to_cents(f'{value_change} - inflow + outflow')} AS unexplained",
    )
