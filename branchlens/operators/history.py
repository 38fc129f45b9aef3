"""Build per-field change history and per-client edit sessions from the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, all_not_null, literal
from branchlens.functions.values import day_of, seconds_between
from branchlens.operators.ranking import OrderedGroups, first_per_group

FIELD_KEYS = ("client_id", "plan_id", "table_name", "field_name")


def get_field_changes(audit_log: DataFrame) -> DataFrame:
    """Return audit rows that have a client, table, field and timestamp. ``plan_id`` is null for client-level fields."""
    valid_df = audit_log.filter(
        all_not_null("client_id", "table_name", "field_name", "changed_at")
    )
    return valid_df.selectExpr(
        *FIELD_KEYS, "changed_at", "event_id", "old_value", "new_value"
    )


def build_validity_intervals(field_values: DataFrame) -> DataFrame:
    """Deduplicate to one value per field and ``valid_from``, and set ``valid_to`` to the field's next ``valid_from``."""
    columns = [*FIELD_KEYS, "valid_from", "event_id", "field_value"]
    deduplicated_df = first_per_group(
        field_values.selectExpr(*columns),
        [*FIELD_KEYS, "valid_from"],
        ["event_id DESC", "field_value DESC"],
    )
    intervals = OrderedGroups(
        deduplicated_df, FIELD_KEYS, ["valid_from DESC"]
    ).with_previous("valid_from", "valid_to")
    return intervals.selectExpr(
        *FIELD_KEYS, "valid_from", "valid_to", "event_id", "field_value"
    )


def get_latest_per_day(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key and calendar day, which limits even a hot key to one row per day."""
    dated_changes = changes.selectExpr(
        key,
        "event_id",
        "changed_at",
        f"unix_date({day_of('changed_at')}) AS change_day",
    )
    return first_per_group(
        dated_changes, [key, "change_day"], ["changed_at DESC", "event_id DESC"]
    )


def join_recent_change(
    trades: DataFrame, daily_changes: DataFrame, key: str, lookback_days: int
) -> DataFrame:
    """Inner join each trade to the latest change for its ``key`` on the trade date or up to ``lookback_days`` earlier.

    This is a binned range join with bins as wide as the lookback window, so each row from ``get_latest_per_day`` enters
    the join at most twice and a trade is compared with at most ``lookback_days + 1`` of them. Spark decides whether to
    broadcast from the size before the explode, so exploding to one row per day would broadcast far more than it estimated.
    """
    bin_days = lookback_days + 1
    next_change_sql = f"lead(change_day) OVER (PARTITION BY {key} ORDER BY change_day)"
    intervals = daily_changes.selectExpr(
        "*", f"least(change_day + {lookback_days}, {next_change_sql} - 1) AS last_day"
    )
    binned_changes = intervals.selectExpr(
        "*",
        f"explode(sequence(change_day DIV {bin_days}, last_day DIV {bin_days}, 1)) AS slot",
    )
    return (
        trades.selectExpr("*", f"unix_date({day_of('trade_date')}) AS day")
        .selectExpr("*", f"day DIV {bin_days} AS slot")
        .join(binned_changes, [key, "slot"])
        .filter("day BETWEEN change_day AND last_day")
        .selectExpr(
            *trades.columns, "event_id", "changed_at", "day - change_day AS days_before"
        )
    )


def sessionize_edits(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Group each client's edits into sessions separated by more than ``gap`` of inactivity.

    Edits are assigned to time bins one gap wide, so all edits in a bin belong to the same session. The window functions
    run over a client's bins, whose number is bounded by the time range, rather than over an unbounded number of edits.
    """
    gap_seconds = int(gap.total_seconds())
    bin_sql = f"floor({seconds_between(literal(datetime(1970, 1, 1)), 'changed_at')} / {gap_seconds})"
    binned_edits = edits.selectExpr("*", f"CAST({bin_sql} AS BIGINT) AS slot")
    window_sql = "OVER (PARTITION BY client_id ORDER BY slot)"
    session_starts = (
        binned_edits.groupBy("client_id", "slot")
        .agg(
            *to_columns("min(changed_at) AS first_edit", "max(changed_at) AS last_edit")
        )
        .selectExpr(
            "*",
            f"first_edit <= lag(last_edit) {window_sql} + INTERVAL {gap_seconds} SECONDS AS continues",
        )
        .selectExpr(
            "client_id",
            "slot",
            f"max(IF(continues, NULL, first_edit)) {window_sql} AS session_start",
        )
    )
    return (
        binned_edits.join(session_starts, ["client_id", "slot"])
        .groupBy("client_id", "session_start")
        .agg(
            *to_columns(
                "max(changed_at) AS session_end",
                "count(DISTINCT event_id) AS event_count",
                "count(DISTINCT table_name) AS table_count",
            )
        )
    )
