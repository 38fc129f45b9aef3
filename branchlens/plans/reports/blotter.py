"""The trade blotter: a branch's reportable trades in full detail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.people import ENTRY_USER
from branchlens.functions.sql import is_in
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import IS_CASH, get_priced_trades
from branchlens.operators.profiles import enrich_trades
from branchlens.operators.scope import BranchCodes, Scope, resolve_scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.reports.issue import publish_report
from branchlens.plans.reports.layouts import BLOTTER_LAYOUT
from branchlens.sources.tables import DealerTables, Source, open_tables

BLOTTER_TRADE_CODES = (*codes.PURCHASE_CODES, *codes.REDEMPTION, *codes.SWITCH_CODES)


def build_blotter(tables: DealerTables, scope: Scope, period: Period) -> DataFrame:
    """Build the blotter with all its report columns."""
    reportable_trades = get_priced_trades(tables, period).filter(
        is_in("trade_code", BLOTTER_TRADE_CODES)
    )
    non_cash_funds = tables["fund_variants"].filter(f"NOT {IS_CASH}")
    trades = join_lookup(
        scope.restrict(reportable_trades), non_cash_funds, "variant_id", "left_semi"
    )
    tables = scope.narrow(tables, trades, investors="client_id", plans="plan_id")
    users = tables["staff_users"].selectExpr("user_id AS entry_user_id", "user_name")
    report = join_lookup(
        enrich_trades(trades, tables, period.end), users, "entry_user_id", "left"
    )
    return BLOTTER_LAYOUT.arrange(report.selectExpr("*", f"{ENTRY_USER} AS entry_user"))


def trade_blotter(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """List twelve months of purchases, redemptions and switches with client, plan, fund and KYC detail.

    Cash-account trades are excluded. Saves the full blotter partitioned by branch and returns its summary columns.
    """
    tables = open_tables(spark, source)
    period = Period.rolling_year(as_of)
    scope = resolve_scope(tables["branches"], branches, "Y")
    return BLOTTER_LAYOUT.abridge(
        publish_report(
            build_blotter(tables, scope, period), "trade_blotter", output, scope, period
        )
    )
