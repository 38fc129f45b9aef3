"""Side-by-side comparisons of policies, thresholds and age definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import product
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.people import calendar_age_sql, exact_age_sql
from branchlens.functions.sql import to_columns, all_not_null, literal, is_in
from branchlens.operators.joins import union_all
from branchlens.operators.population import trades_of_year
from branchlens.operators.rules import best_matches
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.parallel import run_in_parallel
from branchlens.plans.review import Request, TradeReview, stage_trades
from branchlens.policies import PolicyError, SamplingPolicy
from branchlens.sources.scratch import stage
from branchlens.sources.tables import Source, open_tables

# Built-in policies from oldest to newest, mapped to the override flag each one runs with.
_OVERRIDE_BY_GENERATION = {"flat": "Y", "approved": "N", "current": "N"}
_BASELINE_PERCENT = 100


def sample_generation_diff(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the trades sampled by the three policy generations, each with its own period, scope and rules."""
    tables = open_tables(spark, source)
    key_columns = ("sample_type", "trade_id", "rep_code")

    def stage_policy_sample(policy: str) -> DataFrame:
        sample = TradeReview.open(
            spark, tables, None, _OVERRIDE_BY_GENERATION[policy], as_of, policy
        ).picks()
        return stage(
            sample.selectExpr(*key_columns, f"sample_sequence AS {policy}_sequence"),
            "picks",
        )

    sequence_columns = [f"{policy}_sequence" for policy in _OVERRIDE_BY_GENERATION]
    return (
        union_all(*run_in_parallel(spark, stage_policy_sample, _OVERRIDE_BY_GENERATION))
        .groupBy(*key_columns)
        .agg(
            *to_columns(*(f"max({column}) AS {column}" for column in sequence_columns))
        )
        .selectExpr("*", f"{all_not_null(*sequence_columns)} AS in_all")
    )


def threshold_what_if(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] | None = None,
    sample_type: str = "SUPERVISION",
    **request: Unpack[Request],
) -> DataFrame:
    """Scale a sample type's amount thresholds and count the trades each group's sample would gain and lose.

    ``percents`` defaults to the policy's ``what_if_percents``. The approved trades are computed once and all
    scenarios are sampled together.
    """
    review = TradeReview.open(spark, source, **request)
    percents = sorted(set(percents or review.policy.what_if_percents))
    scenario_review = replace(
        review,
        policy=_build_scenario_policy(
            review.policy, sample_type, {*percents, _BASELINE_PERCENT}
        ),
    )
    approved_trades = stage_trades(review.approved())
    explode_scenarios_expr = (
        f"explode(array({', '.join(map(literal, percents))})) AS threshold_pct"
    )

    group_scenarios = (
        approved_trades.selectExpr("group_code")
        .distinct()
        .selectExpr("group_code", explode_scenarios_expr)
    )
    candidates = best_matches(approved_trades, scenario_review.policy).selectExpr(
        "group_code", "CAST(sample_type AS INT) AS threshold_pct", "TRUE AS candidate"
    )
    selection_flags = (
        scenario_review.picks(approved_trades)
        .groupBy("group_code", "trade_id")
        .agg(*to_columns("collect_set(CAST(sample_type AS INT)) AS picked_at"))
        .selectExpr("*", explode_scenarios_expr)
        .selectExpr(
            "group_code",
            "threshold_pct",
            "array_contains(picked_at, threshold_pct) AS picked",
            f"array_contains(picked_at, {_BASELINE_PERCENT}) AS picked_today",
        )
    )
    return (
        union_all(group_scenarios, candidates, selection_flags)
        .filter(is_in("threshold_pct", percents))
        .groupBy("threshold_pct", "group_code")
        .agg(
            *to_columns(
                "count(candidate) AS candidates",
                "count_if(picked) AS selected_count",
                "count_if(picked AND NOT picked_today) AS added",
                "count_if(picked_today AND NOT picked) AS dropped",
            )
        )
    )


def _build_scenario_policy(
    policy: SamplingPolicy, sample_type: str, percents: set[int]
) -> SamplingPolicy:
    """Build a policy with one sample type per scenario, named after the scenario's percentage."""
    rules = policy.rules_of(sample_type)
    if all(rule.min_amount is None for rule in rules):
        raise PolicyError(f"No {sample_type} rule has an amount threshold.")
    scaled_rules = tuple(
        replace(
            rule,
            id=rule_id,
            sample_type=str(percent),
            min_amount=(
                None if rule.min_amount is None else rule.min_amount * percent / 100
            ),
        )
        for rule_id, (percent, rule) in enumerate(product(sorted(percents), rules))
    )
    return replace(
        policy,
        rules=scaled_rules,
        quotas={rule.sample_type: policy.quotas[sample_type] for rule in scaled_rules},
    )


def senior_cohort_mismatch(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find clients classified as seniors in the trade sample but not in the KYC sample, or vice versa.

    The trade sample uses the age reached this year and ignores the placeholder birth date; KYC uses completed years.
    """
    tables = open_tables(spark, source)
    client_ages = tables["investors"].selectExpr(
        "client_id",
        "birth_date",
        f"{calendar_age_sql(as_of)} AS calendar_age",
        f"{exact_age_sql(as_of)} AS exact_age",
    )
    is_senior_in_trades = f"calendar_age >= {codes.SENIOR_AGE}"
    mismatched_clients = client_ages.filter(
        f"({is_senior_in_trades}) <> (exact_age >= {codes.SENIOR_AGE})"
    )
    trade_counts = (
        trades_of_year(tables, as_of)
        .groupBy("client_id")
        .agg(*to_columns("count(*) AS trades"))
    )
    changes = tables.during("audit_log", Period.year_to_date(as_of))
    event_counts = changes.groupBy("client_id").agg(
        *to_columns("count(DISTINCT event_id) AS events")
    )
    return (
        mismatched_clients.join(trade_counts, "client_id", "left")
        .join(event_counts, "client_id", "left")
        .selectExpr(
            *client_ages.columns,
            f"IF({is_senior_in_trades}, 'TRADES', 'KYC') AS senior_in",
            "coalesce(trades, 0) AS trade_count",
            "coalesce(events, 0) AS event_count",
        )
    )
