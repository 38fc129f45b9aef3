"""Sample coverage reports by funnel stage, gate, rule and rep."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.operators.joins import union_all
from branchlens.operators.population import trades_of_year
from branchlens.operators.profiles import get_advisor_owned_clients
from branchlens.operators.rules import (
    find_all_matches,
    is_opening_rule_sql,
    build_rule_catalog,
)
from branchlens.operators.sampling import (
    GATE_KEYS,
    find_candidates,
    gate_threshold_sql,
    count_queue_candidates,
    quota_sql,
)
from branchlens.operators.scope import resolve_scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.reports.kyc_samples import build_kyc_sample
from branchlens.plans.reports.leverage import build_leveraged_plans
from branchlens.plans.review import PolicyLike, Request, TradeReview, stage_trades
from branchlens.policies import KycPolicy
from branchlens.sources.scratch import stage
from branchlens.sources.tables import Source


def population_funnel(
    spark: SparkSession,
    source: Source,
    *,
    override: str = "N",
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
) -> DataFrame:
    """Count, per branch, how many of the period's trades are dropped at each stage and how many are selected.

    Each stage is a subset of the previous one, so its drop-off is the difference between two counts and no
    trade-level join between stages is needed.
    """
    review = TradeReview.open(spark, source, None, override, as_of, policy)
    tables = review.tables
    period_trades = tables.during("trades", review.period, review.policy.date_basis)
    client_counts = period_trades.groupBy("branch_id", "client_id").agg(
        *to_columns("count(*) AS trades")
    )
    client_counts = stage(client_counts, "trades-per-client")
    in_scope_counts = eligible_counts = review.scope.restrict(client_counts)
    if review.policy.exclude_advisor_owned:
        eligible_counts = in_scope_counts.join(
            get_advisor_owned_clients(tables["investors"], tables["reps"]),
            "client_id",
            "anti",
        )
    population = stage_trades(review.population(), "branch_id")
    approved_trades = stage_trades(review.approved(population), "branch_id")
    candidates = find_candidates(approved_trades, review.policy)

    # Trade counts entering each stage.
    stage_inputs = {
        "OUT_OF_SCOPE": client_counts,
        "ADVISOR_OWNED": in_scope_counts,
        "NOT_REPORTABLE": eligible_counts,
        "NOT_APPROVED": _to_unit_counts(population),
        "NO_RULE": _to_unit_counts(approved_trades),
        "NOT_SELECTED": _to_unit_counts(
            candidates.selectExpr("branch_id", "trade_id").distinct()
        ),
        "SELECTED": _to_unit_counts(
            review.picks(approved_trades).selectExpr("branch_id", "trade_id").distinct()
        ),
    }
    stage_deltas = [
        stage_inputs[current_stage].selectExpr(
            "branch_id",
            f"stack(2, {literal(current_stage)}, trades, {literal(previous_stage)}, -trades) AS (stage, trades)",
        )
        for previous_stage, current_stage in pairwise([None, *stage_inputs])
    ]
    totals = (
        union_all(*stage_deltas)
        .groupBy("branch_id", "stage")
        .agg(*to_columns("sum(trades) AS trade_count"))
    )
    return totals.filter("trade_count > 0")


def _to_unit_counts(trades: DataFrame) -> DataFrame:
    return trades.selectExpr("branch_id", "1L AS trades")


def sample_gate_report(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Report, per branch group and sample type, whether the gate threshold was met and how many trades were sampled.

    ``short_reps`` counts reps who have candidates but too few to fill their quota. All metrics are derived from
    per-rep candidate counts.
    """
    review = TradeReview.open(spark, source, **request)
    quota_expr = quota_sql(review.policy)
    gate_expr = gate_threshold_sql(review.policy)
    candidate_counts = count_queue_candidates(review.contenders(), review.policy)
    explode_types_expr = f"explode(array({', '.join(map(literal, review.policy.quotas))})) AS sample_type"
    zero_counts = review.scope.members.selectExpr(
        "group_code", explode_types_expr, "0L AS waiting"
    )
    totals = (
        union_all(candidate_counts, zero_counts)
        .groupBy(*GATE_KEYS)
        .agg(
            *to_columns(
                "sum(waiting) AS candidates",
                "count(rep_code) AS rep_count",
                f"sum(least(waiting, {quota_expr})) AS places",
                f"count_if(waiting > 0 AND waiting < {quota_expr}) AS short_reps",
            )
        )
    )
    return totals.selectExpr(
        *GATE_KEYS,
        "candidates",
        f"{gate_expr} AS gate_minimum",
        f"candidates >= {gate_expr} AS gate_open",
        "rep_count",
        f"IF(candidates >= {gate_expr}, places, 0) AS selected_count",
        "short_reps",
    )


def rule_yield(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Count how often each rule matches, is a trade's best match and is sampled, to identify outranked rules."""
    review = TradeReview.open(spark, source, **request)
    policy = review.policy
    approved_trades = stage_trades(review.contenders())
    dfs_by_step = {
        "listed": build_rule_catalog(spark, policy),
        "matched": find_all_matches(approved_trades, policy),
        "best": find_candidates(approved_trades, policy),
        "selected": review.picks(approved_trades),
    }
    tagged_dfs = (
        df.selectExpr("rule_id", "sample_type", f"{literal(step)} AS step")
        for step, df in dfs_by_step.items()
    )
    return (
        union_all(*tagged_dfs)
        .groupBy("rule_id", "sample_type")
        .agg(
            *to_columns(
                f"count_if(step = IF({is_opening_rule_sql(policy)}, 'best', 'matched')) AS matched_count",
                "count_if(step = 'best') AS best_count",
                "count_if(step = 'selected') AS selected_count",
            )
        )
    )


def rep_review_coverage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
) -> DataFrame:
    """Count each rep's appearances in the trade, KYC and leverage reports, and flag active reps who are in none."""
    review = TradeReview.open(spark, source, as_of=as_of, policy=policy)
    period = Period.year_to_date(as_of)
    tables = review.tables
    all_branches_scope = resolve_scope(tables["branches"], override="Y")
    reports = {
        "sampled_trades": (review.picks(), "trade_id"),
        "sampled_events": (
            build_kyc_sample(tables, review.scope, period, KycPolicy.load()),
            "event_id",
        ),
        "listed_plans": (
            build_leveraged_plans(tables, all_branches_scope, period),
            "plan_id",
        ),
    }
    report_items = (
        df.selectExpr("rep_code", f"{literal(name)} AS report", f"{id_column} AS item")
        for name, (df, id_column) in reports.items()
    )
    client_counts = (
        trades_of_year(tables, as_of)
        .groupBy("client_id")
        .agg(*to_columns("count(*) AS trades"))
    )
    trade_counts = client_counts.join(tables["investors"], "client_id").selectExpr(
        "rep_code", "trades"
    )
    rep_counts = (
        union_all(
            union_all(*report_items).distinct(),
            trade_counts,
            tables["reps"].selectExpr("rep_code", "rep_id"),
        )
        .groupBy("rep_code")
        .agg(
            *to_columns(
                "max(rep_id) AS rep_id",
                "coalesce(sum(trades), 0) AS trade_count",
                *(f"count_if(report = {literal(name)}) AS {name}" for name in reports),
                "count(trades) > 0 AND count(report) = 0 AS unreviewed",
            )
        )
    )
    return rep_counts.filter("rep_id IS NOT NULL").selectExpr(
        "rep_id", "rep_code", "trade_count", *reports, "unreviewed"
    )
