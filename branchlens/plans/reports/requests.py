"""Validate and process a batch of review requests."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.operators.joins import join_lookup, union_all
from branchlens.operators.scope import (
    select_branch_header,
    build_scope_from_roots,
    validate_requests,
)
from branchlens.plans.parallel import run_in_parallel
from branchlens.plans.reports.trade_samples import ORDER, build_trade_sample
from branchlens.plans.review import PolicyLike, TradeReview
from branchlens.policies import SamplingPolicy
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables

_REQUEST_SCHEMA = "branch_code string, override_flag string"
_PARTITION_BY_STATUS = Split(
    "verdict", "IF(error_code IS NULL, 'accepted', 'rejected')"
)
_PARTITION_BY_REQUEST = Split("request", "concat(requested_code, '-', override)")


def check_review_requests(
    spark: SparkSession,
    source: Source,
    *,
    requests: DataFrame | str,
    output: str | None = None,
) -> DataFrame:
    """Validate each review request and return its root branch, or an error code and message.

    ``requests`` is a DataFrame with the columns ``branch_code`` and ``override_flag``, or a path to CSV files with that
    header. An invalid request does not fail the batch. Accepted and rejected requests are saved in separate partitions.
    """
    validated = validate_requests(
        _to_requests_df(spark, requests), open_tables(spark, source)["branches"]
    )
    return (
        SavedTable(
            spark,
            f"{resolve_output_folder(spark, output)}/review_requests",
            _PARTITION_BY_STATUS,
        )
        .replace(validated)
        .read()
    )


def serve_review_requests(
    spark: SparkSession,
    source: Source,
    *,
    requests: DataFrame | str,
    as_of: datetime,
    policy: PolicyLike = "current",
    output: str | None = None,
) -> DataFrame:
    """Build a trade sample for each valid review request, labelled with the requested branch.

    See ``check_review_requests`` for the format of ``requests``. Sampling runs once for all group requests and once for
    all single-branch requests, regardless of overlap. Each request's full report is saved in partition
    ``<code>-<N or Y>``, and a rerun overwrites only the partitions it requests. A request that is rejected or has an
    empty sample is returned as a single row with null trade columns.
    """
    tables, policy = open_tables(spark, source), SamplingPolicy.load(policy)
    period = policy.period(as_of)
    branches = tables["branches"]
    validated = validate_requests(
        _to_requests_df(spark, requests), branches
    ).selectExpr(
        "branch_code AS requested_code",
        "override_flag",
        "error_code",
        "root_code AS group_code",
        "upper(trim(override_flag)) AS override",
    )
    branch_header = select_branch_header(branches, "requested")
    validated = stage(
        join_lookup(validated.distinct(), branch_header, "requested_code", "left"),
        "requests",
    )
    accepted = (
        validated.filter("error_code IS NULL")
        .drop("override_flag", "error_code")
        .distinct()
    )
    # Safe to collect: there are at most two valid requests per branch, one for each override value.
    request_rows = accepted.selectExpr(
        "requested_code", "override", "group_code"
    ).collect()

    def build_sample(override: str) -> DataFrame:
        scope = build_scope_from_roots(
            branches,
            {code: root for code, flag, root in request_rows if flag == override},
            override,
        )
        sample = build_trade_sample(TradeReview(tables, scope, period, policy))
        with_group = (
            sample if "group_code" in sample.columns else scope.restrict_by_code(sample)
        )
        return with_group.selectExpr("*", f"{literal(override)} AS override")

    reports = join_lookup(
        union_all(*run_in_parallel(spark, build_sample, ("N", "Y"))),
        accepted,
        ["group_code", "override"],
    )
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/requested_samples",
        _PARTITION_BY_REQUEST,
        ORDER,
    )
    partitions = [f"{code}-{override}" for code, override, _ in request_rows]
    table.replace(
        reports,
        partitions,
        period_from=period.start,
        period_to=period.end,
        policy=asdict(policy),
    )

    sample_columns = (
        "branch_code",
        "sample_type",
        "trade_id",
        "rep_code",
        "rule_id",
        "sample_sequence",
    )
    sampled_trades = table.read(partitions).selectExpr(
        "requested_code", "override", *sample_columns
    )
    return validated.join(
        sampled_trades, ["requested_code", "override"], "left"
    ).selectExpr(
        "requested_code",
        "override_flag",
        "error_code",
        *branch_header.columns[1:],
        "group_code",
        f"{literal(period.start)} AS period_from",
        f"{literal(period.end)} AS period_to",
        *sample_columns,
    )


def _to_requests_df(spark: SparkSession, requests: DataFrame | str) -> DataFrame:
    if isinstance(requests, str):
        return spark.read.csv(
            requests, _REQUEST_SCHEMA, header=True, enforceSchema=False
        )
    return requests
