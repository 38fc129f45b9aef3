"""Full-depth traversal of the branch hierarchy. Review groups, by contrast, use only the immediate parent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns
from branchlens.operators.graph import build_ancestor_chains
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import trades_of_year
from branchlens.operators.scope import with_parent_branch
from branchlens.period import DEFAULT_AS_OF
from branchlens.sources.tables import Source, open_tables


def branch_ancestry(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each branch's root, depth and year-to-date trade count, including the trades of its descendants.

    ``top_code`` and ``depth`` are null for a branch whose ancestor chain contains a cycle.
    """
    tables = open_tables(spark, source)
    branches = tables["branches"]
    parent_expr = "IF(parent_id <> branch_id, parent_code, NULL) AS parent"
    chains = build_ancestor_chains(
        with_parent_branch(branches).selectExpr("branch_code AS node", parent_expr)
    )
    trade_counts = (
        trades_of_year(tables, as_of)
        .groupBy("branch_id")
        .agg(*to_columns("count(*) AS trades"))
    )
    subtree_counts = (
        join_lookup(
            trade_counts,
            branches.selectExpr("branch_id", "branch_code AS node"),
            "branch_id",
        )
        .join(chains, "node")
        .selectExpr("explode(chain) AS node", "trades")
        .groupBy("node")
        .agg(*to_columns("sum(trades) AS trades"))
    )
    return chains.join(subtree_counts, "node", "left").selectExpr(
        "node AS branch_code",
        "IF(looped, NULL, element_at(chain, -1)) AS top_code",
        "IF(looped, NULL, size(chain) - 1) AS depth",
        "coalesce(trades, 0) AS subtree_trades",
    )
