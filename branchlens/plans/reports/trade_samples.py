"""Trade sample reports: the trades selected for each rep in a branch review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any, Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.operators.approvals import with_approval_labels
from branchlens.operators.joins import join_lookup, prefilter_tables
from branchlens.operators.profiles import enrich_trades
from branchlens.operators.rules import matches_any_rule_sql, rule_attribute_sql
from branchlens.operators.scope import BranchCodes, select_branch_header
from branchlens.period import DEFAULT_AS_OF
from branchlens.plans.reports import layouts
from branchlens.plans.reports.issue import publish_report
from branchlens.plans.review import PolicyLike, Request, TradeReview
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.sources.scratch import stage
from branchlens.sources.tables import Source

ORDER = ("sample_type", "rep_code", "sample_sequence")


def build_trade_sample(review: TradeReview) -> DataFrame:
    """Build the sample with all report columns. Sampled trades are staged first, so only those rows are enriched."""
    tables = review.tables
    period = review.period
    policy = review.policy
    layout = layouts.SAMPLE_LAYOUTS[policy.layout]
    required_columns = {"group_code", "branch_code", "trade_code", "wire_number"}
    required_columns |= {*TABLE_SCHEMAS["trades"], *layouts.EVIDENCE_COLUMNS} & set(
        layout.written.split()
    )
    sample = review.picks()
    sample = stage(
        sample.selectExpr(
            *(column for column in sample.columns if column in required_columns)
        ),
        "picks",
    )

    report = enrich_trades(
        sample,
        prefilter_tables(tables, sample, investors="client_id", plans="plan_id"),
        period.end,
    )
    for prefix in ("group", "branch"):
        report = join_lookup(
            report, select_branch_header(tables["branches"], prefix), f"{prefix}_code"
        )
    return layout.arrange(
        report.selectExpr(
            "*",
            f"{literal(period.start)} AS period_from",
            f"{literal(period.end)} AS period_to",
            f"{rule_attribute_sql(policy, 'description')} AS selection_rule",
        )
    )


def trade_sample(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    output: str | None = None,
) -> DataFrame:
    """Select each rep's supervision, direct, senior and new-account trades for review.

    Selection is deterministic: trades are ranked by rule, then amount, then trade id, so a rerun selects the same
    trades. The full report is saved partitioned by branch group, and its main columns are returned.
    """
    review = TradeReview.open(spark, source, branches, override, as_of, policy)
    report = publish_sample(build_trade_sample(review), "trade_sample", output, review)
    return layouts.SAMPLE_LAYOUTS[review.policy.layout].abridge(report)


def trade_sample_individual(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    output: str | None = None,
) -> DataFrame:
    """Run the trade sample for each branch individually, without grouping it with its main branch or sub-branches."""
    return trade_sample(
        spark,
        source,
        branches=branches,
        override="Y",
        as_of=as_of,
        policy=policy,
        output=output,
    )


def trade_sample_approved(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "approved",
    output: str | None = None,
) -> DataFrame:
    """Run the second-generation trade sample: twelve months, with approvals checked on globally deduplicated orders."""
    return trade_sample(
        spark,
        source,
        branches=branches,
        override=override,
        as_of=as_of,
        policy=policy,
        output=output,
    )


def trade_sample_flat(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "flat",
    output: str | None = None,
) -> DataFrame:
    """Run the first-generation trade sample: twelve months per branch, with flat ranks and no approval check."""
    return trade_sample(
        spark,
        source,
        branches=branches,
        override="Y",
        as_of=as_of,
        policy=policy,
        output=output,
    )


def approval_source_sample(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """Sample all reviewed trades and label each as approved by the branch, head office or no authorised approver.

    Gate thresholds and quotas do not depend on the reviewer, so labels are added only after sampling.
    """
    review = TradeReview.open(spark, source, **request)
    reviewed = review.reviewed().filter(matches_any_rule_sql(review.policy.rules))
    sample = with_approval_labels(
        review.picks(reviewed), review.tables, review.policy.rep_specific_grants
    ).selectExpr(
        "group_code",
        "branch_code",
        "sample_type",
        "trade_id",
        "order_id",
        "client_id",
        "rep_code",
        "gross_amount",
        "rule_id",
        "sample_sequence",
        "approver_branch_code AS order_branch_code",
        "tier1_user_id",
        "reviewer_name",
        "approver_rep_id",
        "approval_label",
        "any_rep_label",
    )
    return publish_sample(sample, "approval_source_sample", output, review)


def publish_sample(
    df: DataFrame,
    table_name: str,
    output: str | None,
    review: TradeReview,
    order: Sequence[str] = ORDER,
    **notes: Any,
) -> DataFrame:
    """Write a review's sample or ranked candidates in sort order, with the policy as metadata, and read them back.

    Each combination of layout and scope type has its own table so that outputs never mix. The default layout and each
    layout's default scope type add no suffix to the table name.
    """
    layout = review.policy.layout
    override = review.scope.override
    table_name += "" if layout == "current" else f"_{layout}"
    if override != ("Y" if layout == "flat" else "N"):
        table_name += "_individual" if override == "Y" else "_group"
    return publish_report(
        df,
        table_name,
        output,
        review.scope,
        review.period,
        order,
        policy=asdict(review.policy),
        **notes,
    )
