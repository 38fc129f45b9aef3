"""Aggregate the field-level audit log into know-your-client (KYC) change events and sample each rep's latest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from branchlens import codes
from branchlens.functions import people
from branchlens.functions.sql import all_of, to_columns, case_when, literal, is_in
from branchlens.functions.values import day_of, has_text
from branchlens.operators.joins import join_lookup, join_staged
from branchlens.operators.ranking import OrderedGroups, top_n_per_group
from branchlens.operators.scope import Scope
from branchlens.operators.skew import join_dimensions
from branchlens.period import Period
from branchlens.policies import KycPolicy
from branchlens.sources.scratch import stage
from branchlens.sources.tables import DealerTables

# A logged event that affects two clients, plans or accounts counts as two events.
EVENT_KEYS = ("event_id", "client_id", "plan_id", "account_id")
QUEUE_KEYS = ("rep_id", "group_code", "cohort")
LATEST_FIRST = [f"{column} DESC" for column in ("event_time", *EVENT_KEYS)]

# Clients with a null age default to the REGULAR cohort.
COHORT = f"IF(age >= {codes.SENIOR_AGE}, 'SENIOR', 'REGULAR')"

# Report labels for change types and sample types.
CHANGE_TYPE = case_when(
    {
        "New Client": f"{day_of('event_time')} = {day_of('client_setup')}",
        "New Plan": f"{day_of('event_time')} = {day_of('plan_setup')}",
    },
    otherwise="KYC Update",
)
SAMPLE_TYPE = case_when(
    {
        "KYC": "cohort = 'REGULAR'",
        "KYC Update Senior 70+": "change_type = 'KYC Update'",
    },
    otherwise="New Plan/Client Senior 70+",
)


def filter_eligible_changes(audit_log: DataFrame, period: Period) -> DataFrame:
    """Keep the period's audit rows that set a KYC field to a non-blank value, excluding user and date fields."""
    return audit_log.filter(
        all_of(
            period.contains("changed_at"),
            is_in("table_name", codes.KYC_TABLES),
            f"field_name <> {literal(codes.EDITING_USER_FIELD)}",
            *(
                f"NOT contains(field_name, {literal(marker)})"
                for marker in codes.DATE_FIELD_MARKERS
            ),
            has_text("new_value"),
        )
    )


def get_period_changes(tables: DealerTables, period: Period) -> DataFrame:
    """Return the period's eligible changes from the dealer's audit log."""
    return filter_eligible_changes(tables.during("audit_log", period), period)


def aggregate_change_events(changes: DataFrame) -> DataFrame:
    """Aggregate field-level changes into events, using the earliest ``changed_at`` as the event time."""
    return changes.groupBy(*EVENT_KEYS).agg(
        *to_columns("min(changed_at) AS event_time")
    )


def get_kyc_clients(investors: DataFrame, as_of: datetime) -> DataFrame:
    """Select the client columns for KYC reports, including the branch and rep that changes are attributed to."""
    return investors.selectExpr(
        "client_id",
        "branch_id",
        "rep_id",
        f"{people.CLIENT_NAME} AS client_name",
        "birth_date",
        f"{people.exact_age_sql(as_of)} AS age",
        "client_setup",
    )


def get_events_and_clients(
    tables: DealerTables, scope: Scope, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return the period's events and the in-scope clients, unjoined. Audit rows are filtered before aggregation."""
    clients = scope.restrict(get_kyc_clients(tables["investors"], period.end))
    tables = scope.narrow(
        tables.replacing(audit_log=get_period_changes(tables, period)),
        clients,
        audit_log="client_id",
    )
    return aggregate_change_events(tables["audit_log"]), clients


def get_client_events(tables: DealerTables, scope: Scope, period: Period) -> DataFrame:
    """Join the period's events to in-scope clients, spreading the events of heavily edited clients across tasks."""
    events, clients = get_events_and_clients(tables, scope, period)
    return with_clients(events, clients, like=get_period_changes(tables, period))


def with_clients(
    changes: DataFrame, clients: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join events or field-level changes to clients, estimating skew from ``changes`` or the cheaper proxy ``like``."""
    return join_dimensions(changes, {"client_id": clients}, ", ".join(EVENT_KEYS), like)


def with_rep_by_id(df: DataFrame, reps: DataFrame) -> DataFrame:
    """Left join the rep's code and name. KYC reports join on the client's ``rep_id``, trade reports on ``rep_code``."""
    return join_lookup(
        df,
        reps.selectExpr("rep_id", "rep_code", f"{people.REP_NAME} AS rep_name"),
        "rep_id",
        "left",
    )


def with_plan_setup(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_setup``. Most changes have a null ``plan_id``, so they are salted with ``event_id`` to avoid skew."""
    plan_setups = plans.selectExpr("plan_id", "plan_id AS _spread", "plan_setup")
    salted = df.selectExpr("*", "coalesce(plan_id, event_id) AS _spread")
    return salted.join(plan_setups, ["plan_id", "_spread"], "left").drop("_spread")


def with_change_type(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``change_type``, which distinguishes changes made on a client's or plan's setup date from later updates."""
    return with_plan_setup(events, plans).selectExpr(
        "*", f"{CHANGE_TYPE} AS change_type"
    )


def select_latest_events(events: DataFrame, policy: KycPolicy) -> DataFrame:
    """Select each rep's latest regular and senior events per group, from branches with at least ``policy.gate`` events.

    Events are first limited to the top N per branch, rep and cohort, where N is large enough for any one of these
    combinations to fill a quota or reach the gate threshold.
    """
    max_quota = max(policy.regular_per_rep, policy.senior_per_rep, 1)
    with_cohort = events.selectExpr("*", f"{COHORT} AS cohort")
    latest = top_n_per_group(
        with_cohort,
        ["rep_id", "branch_id", "cohort"],
        LATEST_FIRST,
        max(max_quota, policy.gate),
        "_head",
    )
    eligible = latest.selectExpr(
        "*", "count(*) OVER (PARTITION BY branch_id) AS _seen"
    ).filter(f"_seen >= {policy.gate}")
    return (
        top_n_per_group(
            eligible, QUEUE_KEYS, LATEST_FIRST, max_quota, "sample_sequence"
        )
        .filter(f"sample_sequence <= {_quota_sql(policy)}")
        .drop("_head", "_seen")
    )


def rank_event_queues(events: DataFrame, policy: KycPolicy) -> DataFrame:
    """Rank events within each queue and flag the selected ones, for branches with at least ``policy.gate`` events."""
    events = stage(events, "kyc-events")
    eligible_branches = (
        events.groupBy("branch_id")
        .agg(*to_columns("count(*) AS events"))
        .filter(f"events >= {policy.gate}")
    )
    eligible_events = join_staged(events, eligible_branches, "branch_id", "left_semi")
    return (
        OrderedGroups(eligible_events, QUEUE_KEYS, LATEST_FIRST)
        .numbered("_place")
        .selectExpr(
            *events.columns,
            "int(_place) AS sample_sequence",
            f"_place <= {_quota_sql(policy)} AS selected",
        )
    )


def _quota_sql(policy: KycPolicy) -> str:
    return f"IF(cohort = 'SENIOR', {policy.senior_per_rep}, {policy.regular_per_rep})"
