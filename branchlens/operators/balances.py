"""Point-in-time snapshots of plan balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from branchlens.functions.sql import literal
from branchlens.operators.ranking import first_per_group
from branchlens.sources.tables import DealerTables

# A plan may be reported twice for one date. Break ties on the highest values so that reruns are deterministic.
_LATEST_FIRST = [
    f"{column} DESC"
    for column in (
        "balance_date",
        "market_value",
        "book_value",
        "branch_id",
        "rep_id",
        "client_id",
    )
]


def get_latest_balance_date(balances: DataFrame) -> date | None:
    """Return the latest balance date, or None if there are no balances."""
    return balances.selectExpr("max(balance_date)").first()[0]


def get_latest_balances(tables: DealerTables, before: date = date.max) -> DataFrame:
    """Return the balances for the latest date, optionally limited to dates earlier than ``before``.

    The date is collected first so that it can be pushed down as a literal to prune the scan. Finding it does not read
    older date partitions either.
    """
    for balances in tables.newest_first("plan_balances", before):
        if latest_date := get_latest_balance_date(
            balances.filter(f"balance_date < {literal(before)}")
            if before < date.max
            else balances
        ):
            break
    return balances.filter(f"balance_date = {literal(latest_date)}")


def latest_per_plan(balances: DataFrame) -> DataFrame:
    """Return the latest balance row for each plan, regardless of its age."""
    return first_per_group(balances, ["plan_id"], _LATEST_FIRST)
