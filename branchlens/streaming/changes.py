"""Streaming jobs over the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null
from branchlens.functions.values import trunc_to_month
from branchlens.operators import kyc
from branchlens.operators.history import sessionize_edits
from branchlens.operators.joins import join_lookup
from branchlens.operators.ranking import first_per_group
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.sources.revisions import apply_revision
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.streams import has_batch, merge_stream, run_foreach_batch
from branchlens.sources.tables import Source, open_tables

_LATEST_FIRST = ("changed_at DESC", "event_id DESC", "client_id DESC")


def stream_kyc_latest_change(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each rep's latest KYC change per cohort (regular and senior), in a separate table for each ``as_of``."""
    tables = open_tables(spark, source)
    change_columns = ("event_id", "client_id", "changed_at")
    changes_df = kyc.filter_eligible_changes(
        tables.stream("audit_log", files_per_batch), Period.year_to_date(as_of)
    )
    clients_df = kyc.get_kyc_clients(tables["investors"], as_of)

    def get_latest_per_client(batch_df: DataFrame) -> DataFrame:
        latest_df = first_per_group(batch_df, ["client_id"], _LATEST_FIRST).join(
            clients_df, "client_id"
        )
        return latest_df.selectExpr(
            "rep_id", f"{kyc.COHORT} AS cohort", *change_columns
        )

    return merge_stream(
        changes_df.selectExpr(*change_columns),
        SavedTable(
            spark,
            f"{resolve_output_folder(spark, output)}/kyc_latest_changes/{as_of:%Y%m%dT%H%M%S}",
        ),
        combine=lambda df: first_per_group(df, ["rep_id", "cohort"], _LATEST_FIRST),
        prepare=get_latest_per_client,
        every=every,
        check=tables.check_arrivals,
    )


def stream_kyc_edit_sessions(
    spark: SparkSession,
    source: Source,
    *,
    minutes: int = 30,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each client's audit rows, ending a session after an inactivity gap of more than ``minutes``.

    A late row can merge two sessions, and distinct counts are not additive. The job therefore appends the edits to a
    narrow table, and each batch recomputes its clients' sessions from the earliest one it can affect. Both tables are
    partitioned by month, so earlier months are not read, and only changed sessions are written.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    gap = timedelta(minutes=minutes)
    edits_table = SavedTable(spark, f"{folder}/kyc_edits", Split.by_month("changed_at"))
    sessions_table = SavedTable(
        spark, f"{folder}/kyc_edit_sessions", Split.by_month("session_end")
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(edits_table, batch_id):
            edits_table.append(batch_df.distinct(), batch_id=batch_id)
        if not sessions_table.exists:
            apply_revision(
                sessions_table,
                None,
                sessionize_edits(edits_table.read(), gap),
                batch_id=batch_id,
            )
        elif not has_batch(sessions_table, batch_id):
            lookback_df = batch_df.selectExpr(
                "client_id", f"changed_at - INTERVAL {minutes} MINUTES AS since"
            )
            affected_df = stage(
                _read_client_rows_since(sessions_table, "session_end", lookback_df),
                "touched-sessions",
            )
            lookback_df = lookback_df.union(
                affected_df.selectExpr("client_id", "session_start")
            )
            apply_revision(
                sessions_table,
                affected_df,
                sessionize_edits(
                    _read_client_rows_since(edits_table, "changed_at", lookback_df), gap
                ),
                batch_id=batch_id,
            )

    audit_log_df = tables.stream("audit_log", files_per_batch).filter(
        all_not_null("client_id", "changed_at")
    )
    audit_log_df = audit_log_df.selectExpr(
        "client_id", "changed_at", "event_id", "table_name"
    )
    run_foreach_batch(
        audit_log_df,
        sessions_table.location,
        update_sessions,
        every,
        tables.check_arrivals,
    )
    return sessions_table.read()


def _read_client_rows_since(
    table: SavedTable, time_column: str, lookback_df: DataFrame
) -> DataFrame:
    """Read the rows of each client in ``lookback_df`` from their earliest ``since`` onward.

    ``table`` must be partitioned by the month of ``time_column``.
    """
    start_times_df = stage(
        lookback_df.groupBy("client_id").agg(*to_columns("min(since) AS since")),
        "reach",
    )
    (first_month,) = start_times_df.selectExpr(
        f"string({trunc_to_month('min(since)')})"
    ).first()
    entries_df = table.entries(
        month for month in table.parts if first_month and month >= first_month
    )
    return table.standing(
        join_lookup(entries_df, start_times_df, "client_id")
        .filter(f"{time_column} >= since")
        .drop("since")
    )
