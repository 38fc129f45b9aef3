"""Trade review pipeline stages, shared by the samples and the reports about them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from os import PathLike
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.approvals import (
    build_approver_authority,
    filter_branch_approved,
    join_trade_reviews,
)
from branchlens.operators.joins import union_all
from branchlens.operators.orders import standing_orders_in_scope, top_versions_in_scope
from branchlens.operators.population import (
    get_priced_trades,
    get_reportable_trades,
    build_review_population,
)
from branchlens.operators.rules import matches_any_rule_sql
from branchlens.operators.sampling import (
    draw_sample,
    find_candidates,
    get_top_candidates,
)
from branchlens.operators.scope import BranchCodes, Scope, resolve_scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.policies import SamplingPolicy
from branchlens.sources.scratch import stage
from branchlens.sources.tables import DealerTables, Source, open_tables

PolicyLike = SamplingPolicy | str | PathLike

# Columns needed to evaluate rules and rank candidates.
POPULATION_COLUMNS = (
    "trade_id",
    "group_code",
    "branch_code",
    "order_id",
    "client_id",
    "plan_id",
    "rep_id",
    "rep_code",
    "trade_code",
    "trade_date",
    "gross_amount",
    "channel",
    "trade_watch",
    "plan_code",
    "risk_code",
    "age",
    "horizon_code",
    "new_plan",
)

# Columns of a sampled trade before report enrichment.
SAMPLE_COLUMNS = (
    "group_code",
    "sample_type",
    "rep_code",
    "sample_sequence",
    "rule_id",
    "trade_id",
    "order_id",
    "client_id",
    "plan_id",
    "trade_date",
    "gross_amount",
)

_ORDER_VERSION_SELECTORS = {
    "version_in_scope": top_versions_in_scope,
    "standing_version": standing_orders_in_scope,
}


class Request(TypedDict, total=False):
    """Options for a trade review. By default, all branch groups are reviewed under the current policy."""

    branches: BranchCodes
    override: str
    as_of: datetime
    policy: PolicyLike


@dataclass(frozen=True)
class TradeReview:
    """Sampling pipeline for one policy, scope and period: population, approved trades, candidates, sample."""

    tables: DealerTables
    scope: Scope
    period: Period
    policy: SamplingPolicy

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        branches: BranchCodes = None,
        override: str = "N",
        as_of: datetime = DEFAULT_AS_OF,
        policy: PolicyLike = "current",
    ) -> TradeReview:
        """Load the policy and validate the request. Raises ``PolicyError`` or ``RequestError`` if either is invalid."""
        tables = open_tables(spark, source)
        policy = SamplingPolicy.load(policy)
        return cls(
            tables,
            resolve_scope(tables["branches"], branches, override),
            policy.period(as_of),
            policy,
        )

    def amended(self, **settings: Any) -> TradeReview:
        """Return a copy of this review with the given policy settings overridden."""
        policy = replace(self.policy, **settings)
        return replace(self, policy=policy, period=policy.period(self.period.end))

    def booked(self) -> DataFrame:
        """Return the priced trades booked by in-scope branches in the period, before any join to a large table."""
        return self.scope.restrict(
            get_priced_trades(self.tables, self.period, self.policy.date_basis)
        )

    def population(self, among: DataFrame | None = None) -> DataFrame:
        """Return the trades covered by the review, taken from all booked trades or from the subset ``among``."""
        reportable = get_reportable_trades(
            self.tables, self.scope, self.period, self.policy, among
        )
        return build_review_population(reportable, self.period, self.policy)

    def orders(self) -> DataFrame:
        """Return the version of each order that each group uses for the approval check."""
        return _ORDER_VERSION_SELECTORS[self.policy.approval](
            self.tables, self.scope, self.period
        )

    def reviewed(self, population: DataFrame | None = None) -> DataFrame:
        """Return the population's trades whose order had a first-tier review, joined to that review.

        Trades that are co-bucketed with their orders are joined to them first, before another join shuffles them.
        Otherwise, or if ``population`` is given, orders are joined last, when the fewest trades remain.
        """
        splits = self.tables.by_order()
        if population is not None or not any(is_bucketed for _, is_bucketed in splits):
            trades = self.population() if population is None else population
            return join_trade_reviews(trades, self.orders(), like=self.booked())
        joined_splits = []
        for tables, is_bucketed in splits:
            split_review = replace(self, tables=tables)
            joined_splits.append(
                join_trade_reviews(
                    split_review.booked(), split_review.orders(), is_bucketed
                )
            )
        return self.population(among=union_all(*joined_splits))

    def approved(self, population: DataFrame | None = None) -> DataFrame:
        """Return the population's trades that pass the policy's approval check, with any approval evidence."""
        if self.policy.approval == "none":
            return self.population() if population is None else population
        reviewed = self.reviewed(population)
        return filter_branch_approved(
            reviewed,
            build_approver_authority(self.tables),
            self.policy.rep_specific_grants,
        )

    def contenders(self) -> DataFrame:
        """Return the approved trades that match at least one rule. Spark pushes this filter down as far as it can."""
        return self.approved().filter(matches_any_rule_sql(self.policy.rules))

    def candidates(self) -> DataFrame:
        """Return one row per approved trade and qualifying sample type."""
        return find_candidates(stage_trades(self.contenders()), self.policy)

    def picks(self, approved: DataFrame | None = None) -> DataFrame:
        """Return the sampled trades, without report enrichment."""
        trades = self.contenders() if approved is None else approved
        return draw_sample(get_top_candidates(trades, self.policy), self.policy)


def stage_trades(trades: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize a review's trades for reuse, keeping only the sampling columns and any ``extra_columns``."""
    return stage(
        trades.selectExpr(*dict.fromkeys([*POPULATION_COLUMNS, *extra_columns])),
        "review-trades",
    )
