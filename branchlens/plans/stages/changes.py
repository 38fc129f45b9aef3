"""Intermediate stages of the KYC change sample, from the audit log to ranked events."""

from __future__ import annotations

from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns
from branchlens.operators import kyc
from branchlens.operators.scope import BranchCodes, resolve_scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.policies import KycPolicy
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.sources.tables import DealerTables, Source, open_tables

_CLIENT_COLUMNS = ("branch_id", "rep_id", "rep_code", "rep_name", "client_name")


def _get_ytd_changes(tables: DealerTables, as_of: datetime) -> DataFrame:
    return kyc.get_period_changes(tables, Period.year_to_date(as_of))


def kyc_field_changes(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the year-to-date audit rows that qualify as KYC changes, with their client, rep and branch."""
    tables = open_tables(spark, source)
    changes = kyc.with_clients(
        _get_ytd_changes(tables, as_of), kyc.get_kyc_clients(tables["investors"], as_of)
    )
    return kyc.with_rep_by_id(changes, tables["reps"]).selectExpr(
        *TABLE_SCHEMAS["audit_log"], *_CLIENT_COLUMNS, "age"
    )


def kyc_change_events(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate year-to-date field-level audit rows into events: new client, new plan or KYC update."""
    tables = open_tables(spark, source)
    changes = _get_ytd_changes(tables, as_of)
    events = kyc.with_clients(
        kyc.aggregate_change_events(changes),
        kyc.get_kyc_clients(tables["investors"], as_of),
        like=changes,
    )
    enriched = kyc.with_rep_by_id(
        kyc.with_change_type(events, tables["plans"]), tables["reps"]
    )
    return enriched.selectExpr(
        *kyc.EVENT_KEYS, *_CLIENT_COLUMNS, "event_time", "age", "change_type"
    )


def kyc_gate_report(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: KycPolicy | str | PathLike = "kyc",
) -> DataFrame:
    """Count each in-scope branch's KYC events by cohort, and flag whether the total meets the sampling threshold."""
    tables = open_tables(spark, source)
    scope = resolve_scope(tables["branches"], branches, override)
    events, clients = kyc.get_events_and_clients(
        tables, scope, Period.year_to_date(as_of)
    )
    event_counts = (
        events.groupBy("client_id")
        .agg(*to_columns("count(*) AS events"))
        .join(clients, "client_id")
        .groupBy("branch_id")
        .agg(
            *to_columns(
                "sum(events) AS events",
                f"sum(IF({kyc.COHORT} = 'SENIOR', events, 0)) AS senior",
            )
        )
    )
    return scope.members.join(event_counts, "branch_id", "left").selectExpr(
        "group_code",
        "branch_code",
        "coalesce(events - senior, 0) AS regular_events",
        "coalesce(senior, 0) AS senior_events",
        f"coalesce(events, 0) >= {KycPolicy.load(policy).gate} AS gate_open",
    )


def kyc_eligible_population(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: KycPolicy | str | PathLike = "kyc",
) -> DataFrame:
    """Return every KYC event at a sampled branch with its rank, so that a sample can be extended.

    The events flagged ``selected`` are exactly those in the KYC change sample.
    """
    tables = open_tables(spark, source)
    scope = resolve_scope(tables["branches"], branches, override)
    events = kyc.get_client_events(tables, scope, Period.year_to_date(as_of))
    columns = (
        "group_code",
        "branch_id",
        "rep_id",
        f"{kyc.COHORT} AS cohort",
        *kyc.EVENT_KEYS,
        "event_time",
    )
    return kyc.rank_event_queues(events.selectExpr(*columns), KycPolicy.load(policy))
