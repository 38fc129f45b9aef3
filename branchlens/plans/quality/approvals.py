"""Audits of approval authority, approval exceptions and gaps in approver coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import to_columns, case_when
from branchlens.functions.values import day_of
from branchlens.operators import approvals, kyc
from branchlens.operators.joins import join_lookup, join_skewed_summary
from branchlens.operators.orders import standing_orders
from branchlens.operators.population import trades_of_year
from branchlens.operators.profiles import get_client_reps
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import Source, open_tables

_EXCEPTION_CONDITIONS = {
    "REJECTED": "coalesce(nullif(tier2_action, ''), tier1_action) = 'REJECT'",
    "SELF_REVIEWED": "entry_user_id = tier1_user_id AND entry_user_id <> 0",
    "ONE_USER_BOTH_TIERS": "tier1_user_id = tier2_user_id",
    "REVIEWED_AFTER_SETTLEMENT": f"{day_of('tier1_date')} > {day_of('settlement_date')}",
}


def approval_source(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each reviewed year-to-date trade as approved by the branch, head office or no authorised approver."""
    tables = open_tables(spark, source)
    trades = (
        trades_of_year(tables, as_of)
        .filter("order_id IS NOT NULL")
        .selectExpr("trade_id", "order_id", "client_id")
    )
    orders = (
        standing_orders(tables["order_reviews"])
        .filter("tier1_user_id IS NOT NULL")
        .selectExpr(
            "order_id",
            "branch_code AS approver_branch_code",
            "tier1_user_id",
            "tier1_primary",
        )
    )
    reviewed_trades = join_lookup(
        join_skewed_summary(trades, orders, ["order_id"]),
        get_client_reps(tables),
        "client_id",
        "left",
    )
    return approvals.with_approval_labels(reviewed_trades, tables).selectExpr(
        "trade_id",
        "order_id",
        "approver_branch_code AS order_branch_code",
        "rep_id",
        "tier1_user_id",
        "approval_label",
    )


def kyc_change_authority(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each user involved in a year-to-date KYC change had authority over the client's rep.

    The rule is the same as for orders: a first-tier grant at the client's own branch, for their rep or for all reps.
    """
    tables = open_tables(spark, source)
    edits = (
        kyc.get_period_changes(tables, Period.year_to_date(as_of))
        .groupBy(*kyc.EVENT_KEYS, "user_id")
        .agg(*to_columns("min(changed_at) AS edited_at"))
        .selectExpr(
            "*",
            f"min(edited_at) OVER (PARTITION BY {', '.join(kyc.EVENT_KEYS)}) AS event_time",
        )
    )
    enriched = join_lookup(
        edits, kyc.get_kyc_clients(tables["investors"], as_of), "client_id"
    )
    users = tables["staff_users"].selectExpr(
        "user_id", "user_name", "branch_id AS home_branch_id"
    )
    enriched = join_lookup(
        kyc.with_change_type(enriched, tables["plans"]), users, "user_id", "left"
    )
    grants = approvals.get_branch_grants(
        tables["approver_grants"], tables["staff_users"]
    ).groupBy("branch_id", "user_id")
    authority = case_when(
        {
            "NO_USER": "user_id IS NULL",
            approvals.HEAD_OFFICE: f"home_branch_id = {codes.HEAD_OFFICE}",
            approvals.BRANCH_MANAGER: approvals.COVERS_REP,
        },
        otherwise=approvals.NO_MATCH,
    )
    return join_lookup(
        enriched,
        grants.agg(*to_columns(approvals.GRANTED_REPS)),
        ["branch_id", "user_id"],
        "left",
    ).selectExpr(
        *kyc.EVENT_KEYS,
        "user_id",
        "user_name",
        "branch_id",
        "rep_id",
        "event_time",
        "change_type",
        f"{authority} AS authority",
        "(home_branch_id = branch_id) IS TRUE AS own_branch",
    )


def approval_exceptions(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List trades whose order review was an ineffective control. Sampling checks only who reviewed, so it misses these.

    Return one row per trade and finding: the final decision (head office's, or else the branch's) was a rejection; the
    user who entered the order also reviewed it; one user acted as both tiers; or it was reviewed after settlement.
    """
    tables = open_tables(spark, source)
    orders = standing_orders(tables["order_reviews"]).selectExpr(
        "order_id",
        "tier1_user_id",
        "tier1_action",
        "tier1_date",
        "tier2_user_id",
        "tier2_action",
    )
    findings = ", ".join(
        case_when({finding: condition})
        for finding, condition in _EXCEPTION_CONDITIONS.items()
    )
    return (
        join_skewed_summary(
            trades_of_year(tables, as_of).filter("order_id IS NOT NULL"),
            orders,
            ["order_id"],
        )
        .selectExpr(
            "trade_id",
            f"explode(array({findings})) AS finding",
            "order_id",
            "branch_id",
            "trade_date",
            "gross_amount",
            "tier1_user_id",
        )
        .filter("finding IS NOT NULL")
    )


def approver_coverage_gaps(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find reps who trade at a branch with no authorised approver for their orders, and so are never sampled there."""
    tables = open_tables(spark, source)
    rep_activity = (
        trades_of_year(tables, as_of)
        .groupBy("branch_id", "client_id")
        .agg(*to_columns("count(*) AS trades", "max(trade_date) AS last_trade"))
        .join(get_client_reps(tables), "client_id")
        .groupBy("branch_id", "rep_id", "rep_code")
        .agg(
            *to_columns(
                "sum(trades) AS trade_count", "max(last_trade) AS last_trade_date"
            )
        )
    )
    grants = approvals.get_branch_grants(
        tables["approver_grants"], tables["staff_users"]
    )
    covered_reps = grants.groupBy("branch_id").agg(*to_columns(approvals.GRANTED_REPS))
    branches = join_lookup(
        tables["branches"].selectExpr("branch_id", "branch_code"),
        covered_reps,
        "branch_id",
        "left",
    )
    return (
        join_lookup(rep_activity, branches, "branch_id")
        .filter(f"{approvals.COVERS_REP} IS NOT TRUE")
        .selectExpr("branch_code", "rep_code", "trade_count", "last_trade_date")
    )
