"""Job that maintains the latest balance of each plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.operators.balances import get_latest_balance_date, latest_per_plan
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source, open_tables


def latest_balance_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert each plan's latest balance, and flag plans missing from the latest delivery as ``stale``.

    The initial load writes the historical balances and then merges the latest delivery. Later runs merge everything in
    the source; a replayed or older delivery is a no-op.
    """
    balances = open_tables(spark, source)["plan_balances"]
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/latest_balances",
        Split.by_id("plan_id"),
    )
    delivery_date = get_latest_balance_date(balances)
    if not table.exists:
        table.merge(
            balances.filter(f"balance_date < {literal(delivery_date)}"), latest_per_plan
        )
        balances = balances.filter(f"balance_date = {literal(delivery_date)}")
    latest_date = max(
        (str(day) for day in (delivery_date, table.notes.get("newest_date")) if day),
        default=None,
    )
    table.merge(balances, latest_per_plan, newest_date=latest_date)
    return table.read().selectExpr(
        "*", f"balance_date < CAST({literal(latest_date)} AS DATE) AS stale"
    )
