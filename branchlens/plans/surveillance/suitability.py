"""Suitability checks on individual trades, based on trade amount, fund risk and plan profile."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import literal, is_in
from branchlens.functions.trading import IS_PURCHASE, LATEST_PROFILE
from branchlens.functions.values import normalize_code, day_of
from branchlens.operators.joins import join_lookup
from branchlens.operators.population import trades_of_year
from branchlens.operators.profiles import with_label
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.tables import Source, open_tables


def large_trades(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    threshold: float = 25_000,
    excluded_jurisdictions: Sequence[str] = codes.QUEBEC_CODES,
) -> DataFrame:
    """List twelve months of large purchases and redemptions for clients outside the excluded jurisdictions."""
    tables = open_tables(spark, source)
    period = Period.rolling_year(as_of)
    trades = tables.during("trades", period).filter(
        f"gross_amount >= {literal(threshold)}"
    )
    buy_sell_labels = tables["code_labels"].filter(
        is_in("mnemonic", codes.BUY_AND_SELL_MNEMONICS)
    )
    is_excluded = is_in(
        "jurisdiction", [code.strip(" ").upper() for code in excluded_jurisdictions]
    )
    clients = tables["investors"].selectExpr(
        "client_id", "trim(jurisdiction) AS jurisdiction"
    )
    return (
        with_label(trades, buy_sell_labels, "TRADE", "mnemonic", how="inner")
        .join(
            clients.filter(f"jurisdiction IS NOT NULL AND NOT {is_excluded}"),
            "client_id",
        )
        .selectExpr(
            "trade_id",
            "branch_id",
            "client_id",
            "plan_id",
            "trade_date",
            "trade_code",
            "mnemonic",
            "gross_amount",
            "jurisdiction",
        )
    )


def unsuitable_purchases(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find purchases of higher-risk funds in plans whose risk mix allows nothing above medium.

    ``reaches_threshold`` flags purchases that meet the supervision sample's amount threshold.
    """
    tables = open_tables(spark, source)
    conservative_plans = tables["plans"].filter(
        f"{_allows_risk_expr(codes.MIX_CODES_UP_TO_MEDIUM)} AND NOT {_allows_risk_expr(codes.MIX_CODES_ABOVE_MEDIUM)}"
    )
    higher_risk_funds = tables["fund_variants"].filter(
        is_in("risk_code", codes.HIGHER_RISK_CODES)
    )
    return (
        join_lookup(
            trades_of_year(tables, as_of).filter(IS_PURCHASE),
            higher_risk_funds,
            "variant_id",
        )
        .join(conservative_plans, "plan_id", "left_semi")
        .selectExpr(
            "trade_id",
            "branch_id",
            "client_id",
            "plan_id",
            "variant_id",
            "trade_date",
            "gross_amount",
            "risk_code",
            f"(gross_amount >= {codes.SUPERVISED_HIGHER_RISK_AMOUNT}) IS TRUE AS reaches_threshold",
        )
    )


def _allows_risk_expr(mix_codes: Sequence[str]) -> str:
    return f"exists(risk_mix, share -> (share.percent > 0 AND {is_in(normalize_code('share.code'), mix_codes)}) IS TRUE)"


def profile_at_trade_time(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join each trade to its point-in-time plan profile and flag where the latest profile has a different horizon.

    The samples evaluate trades against the latest profile, which may have been changed to justify the trade.
    """
    tables = open_tables(spark, source)
    effective_profile_expr = "array_max(filter(profile_versions, version -> version.profile_updated <= trade_date))"
    return (
        trades_of_year(tables, as_of)
        .join(tables["plans"], "plan_id")
        .selectExpr(
            "*",
            f"{effective_profile_expr} AS in_force",
            f"{LATEST_PROFILE}.horizon_code AS newest_horizon_code",
        )
        .selectExpr(
            "trade_id",
            "plan_id",
            "trade_date",
            "in_force.*",
            f"datediff({day_of('trade_date')}, {day_of('in_force.profile_updated')}) AS profile_age_days",
            "newest_horizon_code",
            "NOT in_force.horizon_code <=> newest_horizon_code AS horizon_differs",
        )
    )
