"""Build the trade population for a review, with the attributes that the sampling rules evaluate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from branchlens import codes
from branchlens.functions.people import calendar_age_sql
from branchlens.functions.sql import all_of, literal, is_in
from branchlens.functions.trading import CHANNEL, LATEST_PROFILE
from branchlens.operators.joins import join_lookup
from branchlens.operators.profiles import (
    with_risk_label,
    with_label,
    with_rep,
    exclude_advisor_owned,
)
from branchlens.operators.ranking import first_per_group
from branchlens.operators.scope import Scope
from branchlens.operators.skew import join_dimensions
from branchlens.period import Period
from branchlens.policies import SamplingPolicy
from branchlens.sources.tables import DealerTables

IS_CASH = f"fund_type = {literal(codes.CASH_FUND_TYPE)}"
IS_PRICED = "net_amount IS NOT NULL"


def trades_of_year(tables: DealerTables, as_of: datetime) -> DataFrame:
    """Return all trades dated from 1 January up to ``as_of``, regardless of trade code or branch."""
    return tables.during("trades", Period.year_to_date(as_of))


def new_plans(plans: DataFrame, period: Period) -> DataFrame:
    """Return the plans opened during the period."""
    return plans.filter(period.contains("plan_setup")).selectExpr(
        "plan_id", "plan_setup"
    )


def get_opening_trades(trades: DataFrame) -> DataFrame:
    """Return each plan's earliest trade in ``trades``, breaking ties by lowest ``trade_id``."""
    return first_per_group(trades, ["plan_id"], ["trade_date", "trade_id"])


def get_priced_trades(
    tables: DealerTables, period: Period, date_basis: str = "trade_date"
) -> DataFrame:
    """Return the period's trades that have a non-null ``net_amount``."""
    return tables.during("trades", period, date_basis).filter(IS_PRICED)


def get_client_attributes(investors: DataFrame, as_of: datetime) -> DataFrame:
    """Select the client attributes used for sampling."""
    return investors.selectExpr(
        "client_id", "rep_code", f"{calendar_age_sql(as_of)} AS age"
    )


def get_plan_attributes(plans: DataFrame) -> DataFrame:
    """Select the plan attributes used for sampling. The horizon is the current one, regardless of trade date."""
    return plans.selectExpr(
        "plan_id",
        "plan_code",
        "plan_setup",
        f"{LATEST_PROFILE}.horizon_code AS horizon_code",
    )


def get_reportable_trades(
    tables: DealerTables,
    scope: Scope,
    period: Period,
    policy: SamplingPolicy,
    trade_subset: DataFrame | None = None,
) -> DataFrame:
    """Return the priced trades of the scope and period that have a known client, rep, plan, fund and codes.

    Pass ``trade_subset`` to evaluate only some of those trades. Plans and clients are joined last because, at scale,
    those joins shuffle the remaining trades. Names and profiles are added later, for the few sampled trades only.
    """
    scoped_trades = scope.restrict(get_priced_trades(tables, period, policy.date_basis))
    trades = scoped_trades if trade_subset is None else trade_subset
    tables = scope.narrow(tables, scoped_trades, investors="client_id", plans="plan_id")
    labels = tables["code_labels"]
    investors = tables["investors"]
    reps = tables["reps"]
    fund_filter = (
        "fund_type IS NOT NULL" if policy.admit_cash_in_new_plans else f"NOT {IS_CASH}"
    )
    funds = with_risk_label(tables["fund_variants"].filter(fund_filter), labels)
    trades = with_label(trades, labels, "TRADE", how="left_semi")
    trades = join_lookup(
        trades,
        funds.selectExpr("variant_id", "risk_code", f"{IS_CASH} AS cash"),
        "variant_id",
    )

    if policy.exclude_advisor_owned:
        investors = exclude_advisor_owned(investors, reps)
    clients = with_rep(get_client_attributes(investors, period.end), reps)
    plans = get_plan_attributes(
        with_label(tables["plans"], labels, "PLAN", how="left_semi")
    )
    trades = trades.selectExpr("*", f"{CHANNEL} AS channel")
    return join_dimensions(
        trades, {"plan_id": plans, "client_id": clients}, "trade_id", like=scoped_trades
    )


def build_review_population(
    reportable_trades: DataFrame, period: Period, policy: SamplingPolicy
) -> DataFrame:
    """Keep the period's non-cash trades with a listed code, and its trades in a ``new_plan`` (opened in the period)."""
    is_listed_non_cash = all_of(is_in("trade_code", policy.listed_codes), "NOT cash")
    flagged = reportable_trades.selectExpr(
        "*", f"{period.contains('plan_setup')} IS TRUE AS new_plan"
    )
    return flagged.filter(
        all_of(period.contains(policy.date_basis), f"new_plan OR {is_listed_non_cash}")
    )
