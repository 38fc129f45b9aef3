"""Intermediate stages of the trade sample, from booked trades to ranked candidates."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.rules import (
    find_all_matches,
    best_matches,
    is_opening_rule_sql,
)
from branchlens.operators.sampling import rank_queues
from branchlens.plans.reports.trade_samples import publish_sample
from branchlens.plans.review import POPULATION_COLUMNS, Request, TradeReview
from branchlens.sources.tables import Source

_RULE_MATCH_COLUMNS = (
    "trade_id",
    "rule_id",
    "group_code",
    "sample_type",
    "rule_rank",
    "rule_subrank",
)


def trade_population(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Return the trades covered by a review, with the columns that the sampling rules evaluate."""
    review = TradeReview.open(spark, source, **request)
    return review.population().selectExpr(*POPULATION_COLUMNS)


def approved_trades(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Return the in-scope trades whose order was reviewed by an authorised branch approver, with approval evidence."""
    review = TradeReview.open(spark, source, **request)
    if review.policy.approval == "none":
        raise ValueError(
            "This policy checks no approvals, so there is no evidence to list."
        )
    return review.approved().selectExpr(
        "trade_id",
        "group_code",
        "rep_code",
        "order_source",
        "review_id",
        "order_id",
        "order_trade_date",
        "order_amount",
        "snapshot_id",
        "order_type",
        "order_entry_date",
        "tier1_user_id",
        "reviewer_name",
        "approver_branch_code",
        "approver_user_id",
        "approver_name",
        "approver_rep_id",
        "approval_label",
        "tier1_action",
        "tier1_date",
        "tier2_action",
        "tier2_date",
    )


def rule_matches(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Return all matching rules for each in-scope trade, not just the top-ranked one."""
    review = TradeReview.open(spark, source, **request)
    return find_all_matches(review.population(), review.policy).selectExpr(
        *_RULE_MATCH_COLUMNS
    )


def best_rule_per_trade(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Return the top-ranked matching rule per in-scope trade and sample type, regardless of approval."""
    review = TradeReview.open(spark, source, **request)
    matches = best_matches(review.population(), review.policy)
    return matches.filter(f"NOT {is_opening_rule_sql(review.policy)}").selectExpr(
        *_RULE_MATCH_COLUMNS
    )


def eligible_population(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """Return every sample candidate with its rank, so that a sample can be traced or extended.

    The rows flagged ``selected`` are exactly the trade sample. The result is saved partitioned by branch group.
    """
    review = TradeReview.open(spark, source, **request)
    candidates = review.candidates().selectExpr(
        "sample_type",
        "trade_id",
        "group_code",
        "rep_code",
        "rule_id",
        "rule_rank",
        "rule_subrank",
        "gross_amount",
    )
    ranked_candidates = rank_queues(candidates, review.policy)
    return publish_sample(ranked_candidates, "eligible_population", output, review)
