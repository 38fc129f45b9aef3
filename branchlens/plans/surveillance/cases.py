"""Aggregate client surveillance findings into a prioritised case queue per branch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.operators.joins import join_staged, filter_by_keys, union_all
from branchlens.operators.population import trades_of_year
from branchlens.operators.ranking import OrderedGroups
from branchlens.period import DEFAULT_AS_OF
from branchlens.plans.review import PolicyLike, TradeReview
from branchlens.plans.surveillance.accounts import senior_account_drain
from branchlens.plans.surveillance.sequences import (
    bank_change_before_redemption,
    redeem_and_rebuy,
    split_purchases,
)
from branchlens.plans.surveillance.suitability import unsuitable_purchases
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables

_CHECKS = (
    bank_change_before_redemption,
    redeem_and_rebuy,
    senior_account_drain,
    split_purchases,
    unsuitable_purchases,
)
_PRIORITY_ORDER = ("check_count DESC", "finding_count DESC", "client_id")


def surveillance_case_queue(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    output: str | None = None,
) -> DataFrame:
    """Run five client checks and rank each branch's flagged clients, marking whether each is in the trade sample.

    Clients flagged by more checks rank first. The queue is saved partitioned by branch. All findings, including those
    with a null ``client_id``, are saved with their ``details``, partitioned by check. A rerun overwrites both tables.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    review = TradeReview.open(spark, tables, as_of=as_of, policy=policy)
    check_results = []
    for check in _CHECKS:
        findings = check(spark, tables, as_of=as_of)
        if "client_id" not in findings.columns:
            findings = stage(findings, "findings")
            trade_clients = trades_of_year(tables, as_of).selectExpr(
                "trade_id", "client_id"
            )
            findings = findings.join(
                filter_by_keys(trade_clients, findings, ["trade_id"]), "trade_id"
            )
        check_name_sql = f"{literal(check.__name__)} AS check_name"
        check_results.append(
            findings.selectExpr(
                check_name_sql, "client_id", "to_json(struct(*)) AS details"
            )
        )
    findings_table = SavedTable(
        spark, f"{folder}/surveillance_findings", Split("check", "check_name")
    )
    flagged = (
        findings_table.replace(union_all(*check_results), as_of=as_of)
        .read()
        .filter("client_id IS NOT NULL")
    )

    cases = flagged.groupBy("client_id").agg(
        *to_columns("collect_set(check_name) AS names", "count(*) AS finding_count")
    )
    clients = filter_by_keys(tables["investors"], flagged, ["client_id"])
    sampled_clients = (
        review.picks().selectExpr("client_id", "TRUE AS picked").distinct()
    )
    cases = join_staged(
        cases.join(clients, "client_id", "left"), sampled_clients, "client_id", "left"
    ).selectExpr(
        "client_id",
        "branch_id",
        "rep_code",
        "array_join(sort_array(names), ',') AS checks",
        "size(names) AS check_count",
        "finding_count",
        "picked IS TRUE AS sampled",
    )
    ranked_cases = OrderedGroups(cases, ["branch_id"], _PRIORITY_ORDER).numbered(
        "place"
    )
    queue_table = SavedTable(
        spark, f"{folder}/case_queues", Split("branch", "branch_id"), ["queue_position"]
    )
    return queue_table.replace(
        ranked_cases.selectExpr(*cases.columns, "int(place) AS queue_position"),
        as_of=as_of,
    ).read()
