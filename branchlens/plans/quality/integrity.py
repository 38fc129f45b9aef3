"""Checks for referential integrity, branch hierarchy errors, duplicate trades and key skew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import (
    to_columns,
    all_not_null,
    case_when,
    create_inline_table,
    literal,
)
from branchlens.operators.joins import join_skewed_summary, union_all
from branchlens.operators.population import trades_of_year
from branchlens.operators.scope import with_parent_branch
from branchlens.operators.skew import count_rows_per_key
from branchlens.period import DEFAULT_AS_OF
from branchlens.plans.parallel import run_in_parallel
from branchlens.sources.saved import SavedTable
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import DealerTables, Source, open_tables

ColumnRef = tuple[str, str]

# Maps each referenced key, as (table, column), to the foreign key columns that reference it.
FOREIGN_KEYS: dict[ColumnRef, list[ColumnRef]] = {
    ("order_reviews", "order_id"): [("trades", "order_id")],
    ("investors", "client_id"): [("trades", "client_id"), ("audit_log", "client_id")],
    ("plans", "plan_id"): [
        ("trades", "plan_id"),
        ("audit_log", "plan_id"),
        ("plan_balances", "plan_id"),
    ],
    ("fund_variants", "variant_id"): [("trades", "variant_id")],
    ("branches", "branch_id"): [
        ("trades", "branch_id"),
        ("plan_balances", "branch_id"),
        ("investors", "branch_id"),
        ("approver_grants", "branch_id"),
    ],
    ("branches", "branch_code"): [("order_reviews", "branch_code")],
    ("reps", "rep_code"): [("investors", "rep_code")],
    ("staff_users", "user_id"): [
        ("order_reviews", "tier1_user_id"),
        ("approver_grants", "user_id"),
    ],
}
_FOREIGN_KEY_REFS = [ref for refs in FOREIGN_KEYS.values() for ref in refs]
_SOURCE_REF_COLUMNS = ("source_table", "source_column")

_DUPLICATE_TRADE_KEYS = (
    "plan_id",
    "variant_id",
    "trade_code",
    "trade_date",
    "gross_amount",
)


def source_integrity_audit(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count the null and orphaned values of every foreign key, since they silently drop rows from reports.

    Each table is first validated against its declared schema. Orphaned values are saved with their row counts.
    """
    tables = open_tables(spark, source)
    run_in_parallel(
        spark, tables.check, {table for table, _ in [*FOREIGN_KEYS, *_FOREIGN_KEY_REFS]}
    )
    reference_counts = union_all(
        *(_count_key_references(tables, key) for key in FOREIGN_KEYS)
    )
    findings = reference_counts.groupBy(
        *_SOURCE_REF_COLUMNS, "missing", "orphan_value"
    ).agg(*to_columns("sum(row_count) AS row_count"))
    findings = stage(findings, "findings")
    orphans = findings.filter("orphan_value IS NOT NULL").drop("missing")
    SavedTable(spark, f"{resolve_output_folder(spark, output)}/orphan_values").replace(
        orphans
    )
    return (
        union_all(
            findings,
            create_inline_table(spark, _FOREIGN_KEY_REFS, *_SOURCE_REF_COLUMNS),
        )
        .groupBy(*_SOURCE_REF_COLUMNS)
        .agg(
            *to_columns(
                "coalesce(sum(row_count), 0) AS row_count",
                "sum(IF(missing, row_count, 0)) AS null_rows",
                "sum(IF(orphan_value IS NULL, 0, row_count)) AS orphan_rows",
                "count(orphan_value) AS orphan_values",
            )
        )
    )


def _count_key_references(tables: DealerTables, key: ColumnRef) -> DataFrame:
    """Count the rows per value of each foreign key column that references ``key``.

    The referenced column is counted in the same aggregation, which avoids one join per foreign key.
    """
    indexed_refs = list(enumerate([key, *FOREIGN_KEYS[key]]))
    value_dfs = (
        tables[table].selectExpr(f"{column} AS value", f"{i} AS place")
        for i, (table, column) in indexed_refs
    )
    counts = (
        union_all(*value_dfs)
        .groupBy("value")
        .agg(*to_columns(*(f"count_if(place = {i}) AS n{i}" for i, _ in indexed_refs)))
    )
    stack_args = ", ".join(
        f"{literal(table)}, {literal(column)}, n{i}"
        for i, (table, column) in indexed_refs[1:]
    )
    return counts.selectExpr(
        f"stack({len(indexed_refs) - 1}, {stack_args}) AS (source_table, source_column, row_count)",
        "value IS NULL AS missing",
        "IF(n0 = 0, string(value), NULL) AS orphan_value",
    ).filter("row_count > 0")


def branch_hierarchy_audit(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find sub-branches whose parent is missing, unknown or not a main branch, with year-to-date trade counts."""
    tables = open_tables(spark, source)
    problem = case_when(
        {"NO_PARENT": "parent_code IS NULL", "UNKNOWN_PARENT": "parent_id IS NULL"},
        otherwise="PARENT_NOT_MAIN",
    )
    invalid_branches = with_parent_branch(tables["branches"]).filter(
        "branch_type = 'S' AND NOT parent_type <=> 'M'"
    )
    trade_counts = (
        trades_of_year(tables, as_of)
        .groupBy("branch_id")
        .agg(*to_columns("count(*) AS trades"))
    )
    return invalid_branches.join(trade_counts, "branch_id", "left").selectExpr(
        "branch_id",
        "branch_code",
        "branch_status",
        "parent_code",
        f"{problem} AS problem",
        "coalesce(trades, 0) AS trade_count",
    )


def duplicate_trades(spark: SparkSession, source: Source) -> DataFrame:
    """Find trades rebooked under a new id, which inflate gate metrics and can fill a rep's quota with one trade.

    Duplicates match on plan, fund, code, date, amount and order. The lowest id is treated as the original.
    """
    trades = open_tables(spark, source)["trades"].filter(
        all_not_null(*_DUPLICATE_TRADE_KEYS)
    )
    keys = [*_DUPLICATE_TRADE_KEYS, "order_id"]
    trade_groups = trades.groupBy(*keys).agg(
        *to_columns("min(trade_id) AS original_trade_id", "count(*) AS copies")
    )
    return (
        join_skewed_summary(trades, trade_groups.filter("copies > 1"), keys)
        .filter("trade_id > original_trade_id")
        .selectExpr(
            "trade_id",
            "original_trade_id",
            "copies",
            "order_id",
            "plan_id",
            "trade_date",
            "gross_amount",
        )
    )


def heavy_trade_keys(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """List the clients, plans, orders and branches with over ``share`` of all trades, which can cause data skew."""
    trades = open_tables(spark, source)["trades"]
    counts = count_rows_per_key(
        trades, ["client_id", "plan_id", "order_id", "branch_id"]
    )
    metric_exprs = (
        "row_count AS trade_count",
        f"row_count / {trades.count()} AS trade_share",
    )
    return counts.selectExpr("key_column", "key_value", *metric_exprs).filter(
        f"trade_share > {literal(float(share))}"
    )
