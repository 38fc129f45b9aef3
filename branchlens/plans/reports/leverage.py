"""The report of new leveraged plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.functions.trading import IS_ACTIVE_LEVERAGED
from branchlens.functions.values import normalize_code
from branchlens.operators.balances import get_latest_balances
from branchlens.operators.joins import join_lookup
from branchlens.operators.profiles import with_label
from branchlens.operators.scope import (
    BranchCodes,
    Scope,
    select_branch_header,
    resolve_scope,
)
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.reports.issue import publish_report
from branchlens.sources.tables import DealerTables, Source, open_tables


def build_leveraged_plans(
    tables: DealerTables, scope: Scope, period: Period
) -> DataFrame:
    """Return one row per latest balance and loan of each active leveraged plan opened since the period start.

    A plan with no loans is kept, with null loan columns.
    """
    plans = tables["plans"].filter(
        f"{IS_ACTIVE_LEVERAGED} AND plan_setup >= {literal(period.start)}"
    )
    plans = with_label(
        plans, tables["code_labels"], "PLAN", "mnemonic AS plan_mnemonic"
    )
    clients = tables["investors"].selectExpr(
        "client_id",
        "first_name",
        "last_name",
        "ownership",
        "birth_date",
        "jurisdiction",
    )
    reps = tables["reps"].selectExpr(
        "rep_id",
        "dealer_code AS rep_dealer_code",
        "rep_code",
        "first_name AS rep_first_name",
        "last_name AS rep_last_name",
    )
    branch_header = select_branch_header(tables["branches"])
    plan_balances = scope.restrict(get_latest_balances(tables)).join(plans, "plan_id")
    plan_balances = join_lookup(
        plan_balances.join(clients, "client_id", "left"), reps, "rep_id", "left"
    )
    return (
        join_lookup(plan_balances, branch_header, "branch_code")
        .selectExpr("*", "inline_outer(loans)")
        .selectExpr(
            *branch_header.columns,
            "rep_dealer_code",
            "rep_code",
            "rep_first_name",
            "rep_last_name",
            "client_id",
            "plan_id",
            "first_name",
            "last_name",
            "ownership",
            "birth_date",
            "plan_mnemonic",
            "plan_type",
            "plan_setup",
            "market_value",
            "book_value",
            "jurisdiction",
            "balance_date",
            "loan_number",
            f"{normalize_code('loan_status')} AS loan_status",
            f"{normalize_code('lender_code')} AS lender_code",
            "contact",
            f"{normalize_code('collateral_code')} AS collateral_code",
            "requested_amount",
            "loan_amount",
            "loan_start",
            "loan_stop",
            "loan_created",
            "loan_updated",
        )
    )


def leveraged_plans(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """List the active leveraged plans opened since 1 January, with their latest balance and their loans.

    No sampling quota applies. Branch, rep and client come from the balance row, and plans missing from the
    latest balance delivery are excluded. The report is partitioned by branch.
    """
    tables = open_tables(spark, source)
    period = Period.year_to_date(as_of)
    scope = resolve_scope(tables["branches"], branches, "Y")
    return publish_report(
        build_leveraged_plans(tables, scope, period),
        "leveraged_plans",
        output,
        scope,
        period,
    )
