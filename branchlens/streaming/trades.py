"""Streaming jobs over trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null, is_in
from branchlens.functions.trading import CHANNEL, IS_DIRECT
from branchlens.functions.values import day_of, money_total
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import (
    IS_PRICED,
    get_client_attributes,
    get_plan_attributes,
)
from branchlens.operators.profiles import with_rep
from branchlens.operators.ranking import first_per_group
from branchlens.operators.rules import first_rule_met
from branchlens.period import DEFAULT_AS_OF
from branchlens.plans.review import PolicyLike
from branchlens.policies import SamplingPolicy
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.streams import (
    append_stream,
    has_batch,
    merge_stream,
    run_foreach_batch,
)
from branchlens.sources.tables import Source, open_tables

_TOP_CANDIDATE_COLUMNS = ("trade_id", "rule_id", "gross_amount")


def stream_supervision_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming trade under the highest-priority supervision rule that it matches.

    No period, scope or approval filter is applied. An unknown client, plan or fund fails only the rules that reference
    it. Alerts are partitioned by trade month.
    """
    tables = open_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/supervision_alerts"
    rules = SamplingPolicy.load(policy).only("SUPERVISION").rules
    clients_df = get_client_attributes(tables["investors"], as_of)
    # A plan that no rule references behaves like an unknown plan, so most plans can be filtered out before the join.
    plan_code_filter = is_in(
        "plan_code", [code for rule in rules for code in rule.plan_codes]
    )
    horizon_filter = is_in(
        "horizon_code",
        [rule.horizon_code for rule in rules if rule.horizon_code is not None],
    )
    plans_df = get_plan_attributes(tables["plans"]).filter(
        f"{plan_code_filter} OR {horizon_filter}"
    )
    funds_df = tables["fund_variants"].selectExpr("variant_id", "risk_code")

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        trades_df = batch_df.selectExpr("*", f"{CHANNEL} AS channel")
        trades_df = join_lookup(
            join_lookup(trades_df, plans_df, "plan_id", "left"),
            clients_df,
            "client_id",
            "left",
        )
        trades_df = join_lookup(
            with_rep(trades_df, tables["reps"], "left"), funds_df, "variant_id", "left"
        )
        rule_id_expr = first_rule_met(rules)
        return trades_df.selectExpr(
            "trade_id",
            f"{rule_id_expr} AS rule_id",
            "branch_id",
            "client_id",
            "rep_code",
            "trade_date",
            "gross_amount",
        ).filter("rule_id IS NOT NULL")

    table = SavedTable(spark, folder, Split.by_month("trade_date"))
    return append_stream(
        tables.stream("trades", files_per_batch),
        table,
        build_alerts,
        every,
        tables.check_arrivals,
    )


def stream_direct_sample(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each rep's top-ranked direct trade per branch, and return it once the branch has enough candidates.

    The saved table holds one selected trade and one count per branch and rep. Each ``as_of`` has a separate table.
    """
    tables = open_tables(spark, source)
    policy = SamplingPolicy.load()
    clients_df = (
        tables["investors"]
        .filter("rep_code IS NOT NULL")
        .selectExpr("client_id", "rep_code")
    )
    candidates_df = (
        tables.stream("trades", files_per_batch)
        .filter(f"{policy.period(as_of).contains('trade_date')} AND {IS_PRICED}")
        .selectExpr("*", f"{CHANNEL} AS channel")
        .selectExpr("*", f"{first_rule_met(policy.rules_of('DIRECT'))} AS rule_id")
        .filter(all_not_null("branch_id", "rule_id"))
        .selectExpr(
            "branch_id", "client_id", "1L AS candidates", *_TOP_CANDIDATE_COLUMNS
        )
    )
    top_candidates_df = merge_stream(
        candidates_df,
        SavedTable(
            spark,
            f"{resolve_output_folder(spark, output)}/direct_picks/{as_of:%Y%m%dT%H%M%S}",
        ),
        combine=lambda df: _aggregate_top_candidate_and_count(df, "rep_code"),
        prepare=lambda batch_df: _aggregate_top_candidate_and_count(
            batch_df, "client_id"
        )
        .join(clients_df, "client_id")
        .drop("client_id"),
        every=every,
        check=tables.check_arrivals,
    )
    branch_count_expr = (
        "sum(candidates) OVER (PARTITION BY branch_id) AS branch_candidates"
    )
    with_counts_df = top_candidates_df.selectExpr(
        "branch_id", "rep_code", branch_count_expr, *_TOP_CANDIDATE_COLUMNS
    )
    return with_counts_df.filter(f"branch_candidates >= {policy.quotas['DIRECT'].gate}")


def _aggregate_top_candidate_and_count(df: DataFrame, group_key: str) -> DataFrame:
    """Count candidates per branch and key, and select the top one by rule priority, largest amount, then lowest id."""
    top_candidate_expr = f"min_by(struct({', '.join(_TOP_CANDIDATE_COLUMNS)}), struct(rule_id, isnull(gross_amount), -gross_amount, trade_id))"
    aggregated_df = df.groupBy(group_key, "branch_id").agg(
        *to_columns("sum(candidates) AS candidates", f"{top_candidate_expr} AS pick")
    )
    return aggregated_df.selectExpr("branch_id", group_key, "candidates", "pick.*")


def stream_branch_daily_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily trade totals per branch, updating earlier days as late data arrives."""
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/branch_daily_totals",
        Split.by_month("trade_day"),
    )
    tables = open_tables(spark, source)
    totals_df = (
        tables.stream("trades", files_per_batch)
        .filter(all_not_null("branch_id", "trade_date"))
        .groupBy("branch_id", *to_columns(f"{day_of('trade_date')} AS trade_day"))
        .agg(
            *to_columns(
                "count(*) AS trade_count",
                f"count_if({IS_DIRECT}) AS direct_count",
                f"count_if({day_of('entry_date')} > {day_of('trade_date')}) AS late_count",
                f"{money_total('gross_amount')} AS gross_total",
            )
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as a batch is computed, so materialize each batch exactly once, even on replay.
        batch_df.persist().count()
        try:
            if not has_batch(table, batch_id):
                table.merge(batch_df, _get_latest_totals, batch_id=batch_id)
        finally:
            batch_df.unpersist()

    run_foreach_batch(
        totals_df, table.location, upsert_batch, every, tables.check_arrivals
    )
    return table.read()


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per branch and day. Counts only increase, so the highest trade count is the latest."""
    return first_per_group(totals, ["branch_id", "trade_day"], ["trade_count DESC"])
