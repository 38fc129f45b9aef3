"""Single-type samples without report enrichment, for quickly rerunning a sample type after its rules change."""

from __future__ import annotations

from dataclasses import replace
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.plans.review import SAMPLE_COLUMNS, Request, TradeReview
from branchlens.sources.tables import Source


def get_sample_by_type(review: TradeReview, sample_type: str) -> DataFrame:
    """Return the sampled trades for one sample type."""
    return (
        replace(review, policy=review.policy.only(sample_type))
        .picks()
        .selectExpr(*SAMPLE_COLUMNS)
    )


def sample_supervision(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Select each rep's top supervision trades: watchlisted reps, leveraged plans, then risky or large trades."""
    return get_sample_by_type(TradeReview.open(spark, source, **request), "SUPERVISION")


def sample_direct(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Select each rep's largest direct (non-wire) trade, preferring purchases, then redemptions, then switches."""
    return get_sample_by_type(TradeReview.open(spark, source, **request), "DIRECT")


def sample_senior(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Select each rep's top-ranked trade for a client aged 70 or over, preferring plans with the longest horizon."""
    return get_sample_by_type(TradeReview.open(spark, source, **request), "SENIOR")


def sample_new_account(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Select each rep's largest trade among the first trades of plans opened in the period."""
    return get_sample_by_type(TradeReview.open(spark, source, **request), "NEW_ACCOUNT")
