"""Trading volume by branch. The estimates use sketches, so only a few kilobytes per group are shuffled."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null, literal, map_codes
from branchlens.functions.trading import IS_DIRECT
from branchlens.functions.values import round_to_cents, money_sum, trunc_to_month
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import trades_of_year
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source, open_tables

# Maps grouping_id() to a rollup level. A set bit marks a column that is aggregated over at that level.
_ROLLUP_LEVELS = {0b000: "BRANCH", 0b001: "REGION", 0b011: "DEALER", 0b111: "FIRM"}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def branch_activity_rollup(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up year-to-date trading by branch, region, dealer and firm, to plan which branches to review."""
    tables = open_tables(spark, source)
    # Pre-aggregate per client so that the rollup does not replicate every trade once per level.
    client_totals = (
        trades_of_year(tables, as_of)
        .groupBy("branch_id", "client_id")
        .agg(
            *to_columns(
                "count(*) AS trades",
                f"count_if({IS_DIRECT}) AS direct",
                f"{money_sum('gross_amount')} AS gross",
                f"{money_sum('commission')} AS commission",
            )
        )
    )
    level_totals = (
        join_lookup(client_totals, tables["branches"], "branch_id")
        .rollup("dealer_code", "region_code", "branch_code")
        .agg(
            *to_columns(
                "grouping_id() AS level",
                "sum(trades) AS trade_count",
                "count(DISTINCT client_id) AS client_count",
                "sum(direct) AS direct_count",
                f"coalesce({round_to_cents('sum(gross)')}, 0D) AS gross_total",
                f"coalesce({round_to_cents('sum(commission)')}, 0D) AS commission_total",
            )
        )
    )
    return level_totals.selectExpr(
        f"{map_codes('level', _ROLLUP_LEVELS)} AS rollup_level", "* EXCEPT (level)"
    )


def approx_active_clients(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate each branch's distinct trading clients, per month and year to date.

    One HyperLogLog sketch is saved per branch and month. These can be merged to estimate any longer period without
    rescanning the trades.
    """
    months = Period.year_to_date(as_of).months()
    sketches = (
        trades_of_year(open_tables(spark, source), as_of)
        .filter(all_not_null("branch_id", "client_id"))
        .groupBy(
            "branch_id", *to_columns(f"{trunc_to_month('trade_date')} AS trade_month")
        )
        .agg(
            *to_columns(
                "count(*) AS trade_count",
                f"hll_sketch_agg(client_id, {_HLL_BITS}) AS clients",
            )
        )
    )
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/client_sketches",
        Split("month", "trade_month"),
    )
    cumulative_sketch = (
        "hll_union_agg(clients) OVER (PARTITION BY branch_id ORDER BY trade_month)"
    )
    return (
        table.replace(sketches, months)
        .read(months)
        .selectExpr(
            "branch_id",
            "trade_month",
            "trade_count",
            "hll_sketch_estimate(clients) AS month_clients",
            f"hll_sketch_estimate({cumulative_sketch}) AS ytd_clients",
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate rolling twelve-month trade-size percentiles per trade code and fund risk, to calibrate the thresholds."""
    tables = open_tables(spark, source)
    trades = tables.during("trades", Period.rolling_year(as_of))
    funds = tables["fund_variants"].filter("risk_code IS NOT NULL")
    quantiles = f"percentile_approx(gross_amount, array(0.5D, 0.9D, 0.99D), {_PERCENTILE_ACCURACY})"
    return (
        join_lookup(
            trades.filter(all_not_null("trade_code", "gross_amount")),
            funds,
            "variant_id",
        )
        .groupBy("trade_code", "risk_code")
        .agg(*to_columns("count(*) AS trade_count", f"{quantiles} AS amounts"))
        .selectExpr(
            "* EXCEPT (amounts)",
            "amounts[0] AS p50",
            "amounts[1] AS p90",
            "amounts[2] AS p99",
        )
    )


def approx_dominant_clients(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    share: float = 0.05,
) -> DataFrame:
    """Find clients with more than ``share`` of a branch's trades, who may dominate its samples.

    The frequent-items sketch is accurate to within 5% of ``share``. The threshold is set 10% below ``share``, so there
    are no false negatives, but clients slightly below ``share`` may also be returned.
    """
    threshold = share * 0.9
    top_k_expr = f"approx_top_k(client_id, {ceil(2 / threshold)}, {ceil(100 / share)})"
    return (
        trades_of_year(open_tables(spark, source), as_of)
        .filter(all_not_null("branch_id", "client_id"))
        .groupBy("branch_id")
        .agg(*to_columns("count(*) AS branch_trades", f"{top_k_expr} AS heaviest"))
        .selectExpr(
            "branch_id",
            "branch_trades",
            "inline(heaviest) AS (client_id, client_trades)",
        )
        .filter(f"client_trades > branch_trades * {literal(threshold)}")
        .selectExpr("branch_id", "client_id", "branch_trades", "client_trades")
    )
