"""Surveillance checks for accounts that are at risk or excluded from review."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.people import calendar_age_sql
from branchlens.functions.sql import to_columns, literal
from branchlens.functions.trading import IS_ACTIVE_LEVERAGED, IS_REDEMPTION
from branchlens.functions.values import day_of, money_total
from branchlens.operators.balances import get_latest_balances
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import trades_of_year
from branchlens.period import DEFAULT_AS_OF
from branchlens.sources.tables import Source, open_tables


def advisor_owned_trading(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List advisor-owned accounts, which are excluded from sampling, with their year-to-date trade totals.

    ``self_serviced`` is true when the account's owner is also its rep.
    """
    tables = open_tables(spark, source)
    owners = (
        tables["reps"]
        .filter("tax_id <> ''")
        .groupBy("tax_id")
        .agg(
            *to_columns(
                "min(rep_id) AS owner_rep_id",
                "count(*) AS matching_reps",
                "collect_set(rep_code) AS rep_codes",
            )
        )
    )
    by_client = trades_of_year(tables, as_of).groupBy("client_id")
    trade_totals = by_client.agg(
        *to_columns("count(*) AS trades", f"{money_total('gross_amount')} AS gross")
    )
    return (
        join_lookup(tables["investors"], owners, "tax_id")
        .join(trade_totals, "client_id", "left")
        .selectExpr(
            "client_id",
            "owner_rep_id",
            "matching_reps",
            "array_contains(rep_codes, rep_code) IS TRUE AS self_serviced",
            "coalesce(trades, 0) AS trade_count",
            "coalesce(gross, 0D) AS gross_total",
        )
    )


def leverage_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active leveraged plan's loan-to-value ratio, and flag open loans above the latest market value."""
    tables = open_tables(spark, source)
    by_plan = get_latest_balances(tables).groupBy("plan_id")
    plan_values = by_plan.agg(
        *to_columns(
            "max(balance_date) AS balance_date", "max(market_value) AS market_value"
        )
    )
    open_loan_amounts_sql = f"filter(loans, loan -> ({day_of('loan.loan_stop')} > balance_date) IS NOT FALSE).loan_amount"
    loan_total_sql = (
        "aggregate(amounts, 0D, (total, amount) -> total + coalesce(amount, 0D))"
    )
    return (
        plan_values.join(tables["plans"].filter(IS_ACTIVE_LEVERAGED), "plan_id")
        .selectExpr(
            *plan_values.columns,
            f"coalesce({open_loan_amounts_sql}, array()) AS amounts",
        )
        .selectExpr(
            *plan_values.columns,
            "size(amounts) AS open_loans",
            f"round({loan_total_sql}, 2) AS loan_total",
        )
        .selectExpr(
            "*",
            "IF(market_value > 0, loan_total / market_value, NULL) AS loan_to_value",
            "loan_total > market_value AS under_water",
        )
    )


def senior_account_drain(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    share: float = 0.25,
) -> DataFrame:
    """Find seniors whose year-to-date redemptions are at least ``share`` of their last balance before this year."""
    tables = open_tables(spark, source)
    opening_balances = (
        get_latest_balances(tables, before=date(as_of.year, 1, 1))
        .groupBy("client_id", "plan_id")
        .agg(*to_columns("max(market_value) AS market_value"))
        .groupBy("client_id")
        .agg(*to_columns(f"{money_total('market_value')} AS opening_value"))
    )
    redemption_totals = (
        trades_of_year(tables, as_of)
        .filter(f"{IS_REDEMPTION} AND gross_amount > 0")
        .groupBy("client_id")
        .agg(
            *to_columns(
                f"{money_total('gross_amount')} AS redeemed", "count(*) AS redemptions"
            )
        )
    )
    seniors = tables["investors"].filter(
        f"{calendar_age_sql(as_of)} >= {codes.SENIOR_AGE}"
    )
    return (
        seniors.selectExpr("client_id", "rep_id")
        .join(opening_balances, "client_id")
        .join(redemption_totals, "client_id")
        .filter(f"opening_value > 0 AND redeemed >= opening_value * {literal(share)}")
        .selectExpr("*", "redeemed / opening_value AS redeemed_share")
    )
