"""Validate the assumptions that the approval check makes about the order stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, case_when
from branchlens.functions.trading import get_order_source
from branchlens.functions.values import round_to_cents, money_sum
from branchlens.operators.orders import VERSION_KEY, standing_orders
from branchlens.operators.population import trades_of_year
from branchlens.operators.profiles import with_label
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import Source, open_tables


def order_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List orders with multiple rows across the current store and archive, and whether their review ids match."""
    reviews = open_tables(spark, source)["order_reviews"].filter("order_id IS NOT NULL")
    order_counts = reviews.groupBy("order_id").agg(
        *to_columns(
            "count_if(NOT archived) AS current_rows",
            "count_if(archived) AS archive_rows",
            "count(DISTINCT review_id) AS review_ids",
            "count(DISTINCT branch_code) AS branch_codes",
        )
    )
    return order_counts.filter("current_rows + archive_rows > 1").selectExpr(
        "*", "review_ids = 1 AS ids_agree"
    )


def order_version_conflicts(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find orders whose inclusion in the year-to-date review depends on whether it filters before deduplicating.

    Such an order has a version entered in the period, while its effective version was entered outside it.
    """
    period = Period.year_to_date(as_of)
    version_expr = f"struct({', '.join(VERSION_KEY)})"
    reviews = open_tables(spark, source)["order_reviews"].filter("order_id IS NOT NULL")
    order_versions = reviews.groupBy("order_id").agg(
        *to_columns(
            f"max({version_expr}) AS standing",
            f"max({version_expr}) FILTER (WHERE {period.contains('order_entry_date')}) AS period",
        )
    )
    return order_versions.filter("period <> standing").selectExpr(
        "order_id", *_version_column_exprs("standing"), *_version_column_exprs("period")
    )


def _version_column_exprs(struct_column: str) -> list[str]:
    return [
        f"{get_order_source(f'{struct_column}.archived')} AS {struct_column}_source",
        f"{struct_column}.snapshot_id AS {struct_column}_snapshot_id",
        f"{struct_column}.order_entry_date AS {struct_column}_entry_date",
    ]


def order_trade_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's reviewed amount with its booked trades, returning one row per order."""
    tables = open_tables(spark, source)
    reviewed_orders = standing_orders(tables["order_reviews"]).selectExpr(
        "order_id", "order_amount", "TRUE AS reviewed"
    )
    trade_totals = (
        tables["trades"]
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *to_columns(
                "count(*) AS trades",
                f"{round_to_cents(money_sum('gross_amount'))} AS gross_total",
            )
        )
    )
    outcome = case_when(
        {
            "NO_REVIEW": "reviewed IS NULL",
            "NO_TRADES": "trades IS NULL",
            "NO_AMOUNT": "order_amount IS NULL OR gross_total IS NULL",
            "MATCHED": "abs(order_amount - gross_total) < 0.005",
        },
        otherwise="DIFFERENT",
    )
    return reviewed_orders.join(trade_totals, "order_id", "full").selectExpr(
        "order_id",
        "order_amount",
        "coalesce(trades, 0) AS trade_count",
        "gross_total",
        f"{outcome} AS outcome",
    )


def order_type_agreement(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cross-tabulate order types against their trades' mnemonics to check whether they are interchangeable."""
    tables = open_tables(spark, source)
    trades = with_label(
        trades_of_year(tables, as_of), tables["code_labels"], "TRADE", "mnemonic"
    )
    trade_counts = trades.groupBy(
        "order_id", *to_columns(_fill_unknown_expr("mnemonic"))
    ).agg(*to_columns("count(*) AS trades"))
    orders = standing_orders(tables["order_reviews"]).selectExpr(
        "order_id", _fill_unknown_expr("order_type")
    )
    return (
        trade_counts.join(orders, "order_id")
        .groupBy("order_type", "mnemonic")
        .agg(*to_columns("sum(trades) AS trade_count", "count(*) AS order_count"))
        .selectExpr(
            "*",
            "trade_count / sum(trade_count) OVER (PARTITION BY order_type) AS type_share",
        )
    )


def _fill_unknown_expr(column: str) -> str:
    return f"coalesce(nullif({column}, ''), 'UNKNOWN') AS {column}"
