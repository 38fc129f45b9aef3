"""Export the review pack: all five reports for each branch group, plus a manifest."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal, map_codes
from branchlens.operators.joins import union_all
from branchlens.operators.scope import BranchCodes, Scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.parallel import run_in_parallel
from branchlens.plans.reports import (
    approvers,
    blotter,
    kyc_samples,
    leverage,
    trade_samples,
)
from branchlens.plans.review import PolicyLike, TradeReview
from branchlens.policies import KycPolicy
from branchlens.sources.saved import PARTITION_BY_GROUP, SavedTable
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source

ReportSpec = tuple[Callable[[], DataFrame], Sequence[str]]


def review_pack_export(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    kyc_policy: KycPolicy | str | PathLike = "kyc",
    output: str | None = None,
) -> DataFrame:
    """Write all five reports partitioned by branch group, and return a manifest built from the saved data.

    Each report is committed atomically, and the manifest is committed last. Restarting an incomplete export with the
    same parameters and output folder skips the reports already written. Rerunning a completed export rebuilds them all.
    """
    review = TradeReview.open(spark, source, branches, override, as_of, policy)
    kyc_policy = KycPolicy.load(kyc_policy)
    folder = f"{resolve_output_folder(spark, output)}/review_pack"
    report_specs = _get_report_specs(review, kyc_policy)
    parameters = json.dumps(
        {
            "source": review.tables.location,
            "as_of": as_of.isoformat(),
            "groups": review.scope.groups,
            "override": review.scope.override,
            "policy": asdict(review.policy),
            "kyc_policy": asdict(kyc_policy),
        }
    )

    manifest_table = SavedTable(spark, f"{folder}/manifest")
    metadata = {"pack": parameters, "edition": manifest_table.version + 1}

    def export_report(report_name: str) -> DataFrame:
        build_report, sort_columns = report_specs[report_name]
        table = SavedTable(
            spark, f"{folder}/{report_name}", PARTITION_BY_GROUP, sort_columns
        )
        if table.notes != metadata:
            report = build_report()
            with_group = (
                report
                if "group_code" in report.columns
                else review.scope.restrict_by_code(report)
            )
            table.replace(with_group, **metadata)
        return _build_manifest_entries(report_name, table, review.scope)

    manifest = union_all(
        *run_in_parallel(spark, export_report, report_specs)
    ).selectExpr(
        "*",
        f"{literal(review.period.start)} AS period_from",
        f"{literal(review.period.end)} AS period_to",
        f"{literal(parameters)} AS parameters",
    )
    return (
        manifest_table.replace(manifest, **metadata)
        .read()
        .selectExpr("group_code", "report", "row_count", "location")
    )


def _build_manifest_entries(
    report_name: str, table: SavedTable, scope: Scope
) -> DataFrame:
    """Return each group's row count and location in a saved report. Empty groups point to the report's root folder."""
    rows = union_all(
        table.read().selectExpr("group_code", "1 AS line"),
        scope.members.selectExpr("group_code"),
    )
    partition_paths = {group: table.folders([group])[0] for group in table.parts}
    return (
        rows.groupBy("group_code")
        .agg(
            *to_columns(f"{literal(report_name)} AS report", "count(line) AS row_count")
        )
        .selectExpr(
            "*",
            f"{map_codes('group_code', partition_paths, otherwise=literal(table.location))} AS location",
        )
    )


def _get_report_specs(
    review: TradeReview, kyc_policy: KycPolicy
) -> dict[str, ReportSpec]:
    """Map each report name to its builder function and sort columns."""
    tables = review.tables
    scope = review.scope
    as_of = review.period.end
    ytd = Period.year_to_date(as_of)
    return {
        "trade_sample": (
            lambda: trade_samples.build_trade_sample(review),
            trade_samples.ORDER,
        ),
        "kyc_change_sample": (
            lambda: kyc_samples.build_kyc_sample(tables, scope, ytd, kyc_policy),
            kyc_samples.ORDER,
        ),
        "trade_blotter": (
            lambda: blotter.build_blotter(tables, scope, Period.rolling_year(as_of)),
            (),
        ),
        "leveraged_plans": (
            lambda: leverage.build_leveraged_plans(tables, scope, ytd),
            (),
        ),
        "approver_directory": (
            lambda: approvers.build_approver_directory(tables),
            approvers.SORT_COLUMNS,
        ),
    }
