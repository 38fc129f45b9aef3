"""The know-your-client (KYC) change sample."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import kyc
from branchlens.operators.joins import join_lookup, prefilter_tables
from branchlens.operators.scope import (
    BranchCodes,
    Scope,
    select_branch_header,
    resolve_scope,
)
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.reports.issue import publish_report
from branchlens.policies import KycPolicy
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.sources.scratch import stage
from branchlens.sources.tables import DealerTables, Source, open_tables

ORDER = ("rep_code", "sample_sequence", "event_id", "field_name")

_SAMPLED_EVENT_COLUMNS = (
    "group_code",
    *kyc.EVENT_KEYS,
    "event_time",
    "client_setup",
    "cohort",
    "sample_sequence",
)


def _get_clients_in_scope(
    tables: DealerTables, scope: Scope, period: Period
) -> DataFrame:
    return scope.restrict(kyc.get_kyc_clients(tables["investors"], period.end))


def build_kyc_sample(
    tables: DealerTables, scope: Scope, period: Period, policy: KycPolicy
) -> DataFrame:
    """Return the sampled events, each joined to all eligible audit log rows with the same group and event id."""
    events = kyc.get_client_events(tables, scope, period)
    sampled_events = stage(
        kyc.select_latest_events(events, policy).selectExpr(*_SAMPLED_EVENT_COLUMNS),
        "kyc-picks",
    )
    # Semi-join the second audit log scan to the sampled events to avoid shuffling its large values in bulk.
    changes = kyc.get_period_changes(tables, period)
    changes = stage(
        join_lookup(changes, sampled_events, "event_id", "left_semi"), "picked-changes"
    )
    tables = prefilter_tables(tables, changes, investors="client_id", plans="plan_id")
    labelled_events = kyc.with_change_type(sampled_events, tables["plans"]).selectExpr(
        "event_id",
        "group_code",
        "event_time",
        "change_type",
        f"{kyc.SAMPLE_TYPE} AS sample_type",
        "sample_sequence",
    )
    enriched_changes = join_lookup(
        changes, _get_clients_in_scope(tables, scope, period), "client_id"
    )
    enriched_changes = kyc.with_rep_by_id(
        kyc.with_plan_setup(enriched_changes, tables["plans"]), tables["reps"]
    )
    branch_header = select_branch_header(tables["branches"])
    enriched_changes = join_lookup(enriched_changes, branch_header, "branch_code")
    return join_lookup(
        enriched_changes, labelled_events, ["event_id", "group_code"]
    ).selectExpr(
        "group_code",
        *branch_header.columns,
        "rep_code",
        "rep_name",
        "client_name",
        *TABLE_SCHEMAS["audit_log"],
        "event_time",
        "birth_date",
        "age",
        "client_setup",
        "plan_setup",
        "change_type",
        "sample_type",
        "sample_sequence",
    )


def kyc_change_sample(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: KycPolicy | str | PathLike = "kyc",
    output: str | None = None,
) -> DataFrame:
    """Sample each rep's latest regular and latest senior KYC change of the year, with all changed fields.

    A change is attributed to its client's current branch and rep. The report is partitioned by branch group.
    """
    tables = open_tables(spark, source)
    period = Period.year_to_date(as_of)
    policy = KycPolicy.load(policy)
    scope = resolve_scope(tables["branches"], branches, override)
    report_name = (
        "kyc_change_sample_individual" if scope.override == "Y" else "kyc_change_sample"
    )
    report = build_kyc_sample(tables, scope, period, policy)
    return publish_report(
        report, report_name, output, scope, period, ORDER, policy=asdict(policy)
    )


def kyc_change_sample_individual(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: KycPolicy | str | PathLike = "kyc",
    output: str | None = None,
) -> DataFrame:
    """Run the KYC change sample with each branch reviewed individually."""
    return kyc_change_sample(
        spark,
        source,
        branches=branches,
        override="Y",
        as_of=as_of,
        policy=policy,
        output=output,
    )
