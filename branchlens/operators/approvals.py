"""Determine who is authorized to approve orders at each branch and which trades they approved."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchlens import codes
from branchlens.functions.sql import to_columns, case_when
from branchlens.functions.trading import get_order_source
from branchlens.operators.joins import join_bucketed, join_lookup, join_skewed_summary
from branchlens.operators.skew import salted_join, compute_salt_buckets
from branchlens.sources.tables import DealerTables

BRANCH_MANAGER = "BRANCH_MANAGER"
HEAD_OFFICE = "HEAD_OFFICE"
NO_MATCH = "NO_MATCH"

GRANTED_REPS = f"collect_set(coalesce(rep_id, {codes.ALL_REPS})) AS granted_reps"
_HAS_EXPLICIT_GRANT = "array_contains(granted_reps, rep_id)"
COVERS_REP = (
    f"({_HAS_EXPLICIT_GRANT} OR array_contains(granted_reps, {codes.ALL_REPS}))"
)
_GRANTED_REP = f"IF({_HAS_EXPLICIT_GRANT}, rep_id, {codes.ALL_REPS})"
_APPROVER_KEYS = ["approver_branch_code", "tier1_user_id"]


def get_branch_grants(grants: DataFrame, users: DataFrame) -> DataFrame:
    """Return the first-tier grants held by branch staff, excluding head office, with ``approver_name`` added."""
    branch_staff = users.filter(f"branch_id <> {codes.HEAD_OFFICE}").selectExpr(
        "user_id", "user_name AS approver_name"
    )
    return join_lookup(grants.filter("is_primary = 1"), branch_staff, "user_id")


def build_approver_authority(tables: DealerTables) -> DataFrame:
    """Return one row per branch and approver with the approver's ``granted_reps``.

    Aggregating duplicate and overlapping grants into one row lets a single equi-join check a trade against all of them.
    """
    branches = tables["branches"].selectExpr(
        "branch_id", "branch_code AS approver_branch_code"
    )
    grants = join_lookup(
        get_branch_grants(tables["approver_grants"], tables["staff_users"]),
        branches,
        "branch_id",
    )
    grants_by_approver = grants.groupBy(
        *to_columns("approver_branch_code", "user_id AS tier1_user_id", "approver_name")
    )
    return grants_by_approver.agg(*to_columns(GRANTED_REPS))


def filter_branch_approved(
    reviewed_trades: DataFrame, authority: DataFrame, rep_specific: bool = True
) -> DataFrame:
    """Filter the output of ``join_trade_reviews`` to trades whose reviewer was authorized.

    The grant must be for the order's branch and, if ``rep_specific``, cover the trade's rep. The review outcome is not
    checked, because a rejected order that was still traded is as relevant as an accepted one.
    """
    return (
        join_lookup(reviewed_trades, authority, _APPROVER_KEYS)
        .filter(_is_authorized_sql(rep_specific))
        .selectExpr(
            "*",
            "approver_name AS reviewer_name",
            "tier1_user_id AS approver_user_id",
            f"{_GRANTED_REP} AS approver_rep_id",
            f"'{BRANCH_MANAGER}' AS approval_label",
        )
    )


def join_trade_reviews(
    trades: DataFrame,
    orders: DataFrame,
    bucketed: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner join trades to their order's first-tier review on order and group, regardless of the reviewer.

    Unless the inputs are ``bucketed``, the many legs of a bulk order are salted across several tasks. Skew is measured
    on ``trades``, or on ``like`` if given: a DataFrame with a similar key distribution that is cheaper to compute.
    """
    reviewed_orders = orders.filter("tier1_user_id IS NOT NULL").selectExpr(
        "order_id",
        "group_code",
        f"{get_order_source()} AS order_source",
        "review_id",
        "snapshot_id",
        "order_type",
        "order_amount",
        "order_trade_date",
        "order_entry_date",
        "branch_code AS approver_branch_code",
        "tier1_user_id",
        "tier1_primary",
        "tier1_action",
        "tier1_date",
        "tier2_action",
        "tier2_date",
    )
    order_legs = trades.filter("order_id IS NOT NULL")
    join_keys = ["order_id", "group_code"]
    if bucketed:
        return join_bucketed(order_legs, reviewed_orders, join_keys)
    if salt_buckets := compute_salt_buckets(
        trades if like is None else like, {"order_id": reviewed_orders}
    )["order_id"]:
        return salted_join(
            order_legs,
            reviewed_orders,
            "order_id",
            salt_buckets,
            "trade_id",
            also_on=["group_code"],
        )
    return join_skewed_summary(order_legs, reviewed_orders, join_keys)


def with_approval_labels(
    reviewed_trades: DataFrame, tables: DealerTables, rep_specific: bool = True
) -> DataFrame:
    """Label each trade by its reviewer: branch manager, head office or no authorized match.

    ``any_rep_label`` is what ``approval_label`` would be if every grant covered all reps.
    """

    def label_sql(is_authorized: str) -> str:
        conditions = {
            BRANCH_MANAGER: is_authorized,
            HEAD_OFFICE: f"home_branch_id = {codes.HEAD_OFFICE}",
        }
        return case_when(conditions, otherwise=NO_MATCH)

    reviewers = tables["staff_users"].selectExpr(
        "user_id AS tier1_user_id",
        "user_name AS reviewer_name",
        "branch_id AS home_branch_id",
    )
    joined_df = join_lookup(reviewed_trades, reviewers, "tier1_user_id", "left")
    return join_lookup(
        joined_df, build_approver_authority(tables), _APPROVER_KEYS, "left"
    ).selectExpr(
        "*",
        f"IF({_is_authorized_sql(rep_specific)}, {_GRANTED_REP}, NULL) AS approver_rep_id",
        f"{label_sql(_is_authorized_sql(rep_specific))} AS approval_label",
        f"{label_sql(_is_authorized_sql(rep_specific=False))} AS any_rep_label",
    )


def _is_authorized_sql(rep_specific: bool) -> str:
    return f"tier1_primary = 1 AND {COVERS_REP if rep_specific else 'granted_reps IS NOT NULL'}"
