"""Year-to-date activity for every sampled client, so that each sampled item can be reviewed in context."""

from __future__ import annotations

from os import PathLike
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns
from branchlens.operators.joins import (
    join_lookup,
    join_skewed_summary,
    filter_by_keys,
    union_all,
)
from branchlens.operators.orders import standing_orders
from branchlens.operators.profiles import with_label
from branchlens.operators.ranking import OrderedGroups
from branchlens.period import Period
from branchlens.plans.reports.kyc_samples import build_kyc_sample
from branchlens.plans.review import Request, TradeReview
from branchlens.policies import KycPolicy
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import DealerTables, Source

_ITEM_KEYS = ["client_id", "item_type", "item_id"]


def sampled_client_files(
    spark: SparkSession,
    source: Source,
    *,
    kyc_policy: KycPolicy | str | PathLike = "kyc",
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """List year-to-date trades, order reviews and record changes for each client in the trade or KYC sample.

    Items from all branches are included and numbered chronologically; sampled items are flagged as ``selected``.
    The output is sorted by client and ``item_sequence``, so a filter on one client can skip most of the data.
    A rerun overwrites the table.
    """
    review = TradeReview.open(spark, source, **request)
    period = Period.year_to_date(review.period.end)
    sampled_trade_items = review.picks().selectExpr(
        "client_id",
        "stack(2, 'TRADE', trade_id, 'REVIEW', order_id) AS (item_type, item_id)",
    )
    kyc_sample = build_kyc_sample(
        review.tables, review.scope, period, KycPolicy.load(kyc_policy)
    )
    sampled_items = stage(
        sampled_trade_items.union(
            kyc_sample.selectExpr("client_id", "'CHANGE'", "event_id")
        ).distinct(),
        "picked",
    )

    items = _get_client_items(sampled_items, review.tables, period)
    flagged_items = join_lookup(
        items, sampled_items.selectExpr("*", "TRUE AS picked"), _ITEM_KEYS, "left"
    )
    items_by_client = OrderedGroups(
        stage(flagged_items, "items"),
        ["client_id"],
        ["item_time", "item_type", "item_id"],
    )
    report = items_by_client.numbered("item_sequence").selectExpr(
        *_ITEM_KEYS,
        "item_time",
        "item_sequence",
        "amount",
        "picked IS TRUE AS selected",
        "summary",
    )
    output_path = f"{resolve_output_folder(spark, output)}/client_files"
    table = SavedTable(
        spark, output_path, Split.by_id("client_id"), ["client_id", "item_sequence"]
    )
    metadata = {
        "period_from": period.start,
        "period_to": period.end,
        "requested": review.scope.requested,
    }
    return table.replace(report, override=review.scope.override, **metadata).read()


def _get_client_items(
    clients: DataFrame, tables: DealerTables, period: Period
) -> DataFrame:
    """Return the clients' trades and audit events in the period, and the branch reviews of those trades' orders."""
    trades = filter_by_keys(tables.during("trades", period), clients, ["client_id"])
    trades = with_label(trades, tables["code_labels"], "TRADE").selectExpr(
        "client_id",
        "order_id",
        "'TRADE' AS item_type",
        "trade_id AS item_id",
        "trade_date AS item_time",
        "gross_amount AS amount",
        "concat_ws(' in plan ', coalesce(trade_label, 'Trade'), plan_id) AS summary",
    )
    trades = stage(trades, "client-trades")
    client_orders = (
        trades.filter("order_id IS NOT NULL")
        .selectExpr("client_id", "order_id")
        .distinct()
    )
    reviewed_orders = standing_orders(
        filter_by_keys(tables["order_reviews"], trades, ["order_id"])
    ).filter("tier1_date IS NOT NULL")
    reviews = join_skewed_summary(
        client_orders, reviewed_orders, ["order_id"]
    ).selectExpr(
        "client_id",
        "'REVIEW' AS item_type",
        "order_id AS item_id",
        "tier1_date AS item_time",
        "order_amount AS amount",
        "concat_ws(': ', 'Branch review', nullif(tier1_action, '')) AS summary",
    )
    summary_expr = "concat_ws(' ', 'Change of', min(table_name || '.' || field_name))"
    changes = (
        filter_by_keys(tables.during("audit_log", period), clients, ["client_id"])
        .groupBy(*to_columns("client_id", "event_id AS item_id"))
        .agg(
            *to_columns(
                "'CHANGE' AS item_type",
                "min(changed_at) AS item_time",
                f"{summary_expr} AS summary",
            )
        )
    )
    return union_all(trades.drop("order_id"), reviews, changes)
