"""Jobs that maintain tables derived from the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.functions.values import trunc_to_month
from branchlens.operators.history import (
    FIELD_KEYS,
    get_field_changes,
    build_validity_intervals,
)
from branchlens.operators.joins import join_skewed_summary, union_all
from branchlens.period import DEFAULT_AS_OF, Period, add_months
from branchlens.sources.revisions import apply_revision
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables


def audit_lake_load(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Copy the raw audit log into a lake table partitioned by month, and return its rows for the review period.

    Rows with a null ``changed_at`` go to a quarantine table. A rerun overwrites both tables.
    """
    tables = open_tables(spark, source)
    period = Period.year_to_date(as_of)
    folder = resolve_output_folder(spark, output)
    audit_log = tables.raw("audit_log")
    valid_rows = audit_log.filter("changed_at IS NOT NULL").selectExpr(
        "*", f"{trunc_to_month('changed_at')} AS change_month"
    )
    SavedTable(spark, f"{folder}/audit_lake_quarantine").replace(
        audit_log.filter("changed_at IS NULL")
    )
    lake = SavedTable(
        spark, f"{folder}/audit_lake", Split("month", "change_month")
    ).replace(valid_rows)
    return lake.read(period.months()).filter(period.contains("changed_at"))


def merge_audit_delivery(history: SavedTable, audit_rows: DataFrame) -> SavedTable:
    """Merge audit rows into a saved field history. The merge is idempotent and independent of arrival order.

    Each delivered field's validity intervals are rebuilt from the earliest affected interval onward, so a late-arriving
    row splits the interval it falls in. Only the intervals that change are written.
    """
    updates = get_field_changes(audit_rows).selectExpr(
        *FIELD_KEYS, "changed_at AS valid_from", "event_id", "new_value AS field_value"
    )
    if not history.exists:
        return apply_revision(history, None, build_validity_intervals(updates))
    earliest_updates = stage(
        updates.groupBy(*FIELD_KEYS).agg(*to_columns("min(valid_from) AS since")),
        "reach",
    )
    entries = join_skewed_summary(
        history.entries(history.parts_of(earliest_updates)),
        earliest_updates,
        FIELD_KEYS,
    )
    affected = stage(
        history.standing(
            entries.filter("(valid_to <= since) IS NOT TRUE").drop("since")
        ),
        "touched",
    )
    return apply_revision(
        history, affected, build_validity_intervals(union_all(affected, updates))
    )


def kyc_field_history(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of every audited field, in which each value is valid until the next change.

    The initial load writes the changes made more than a month before ``as_of`` and then merges the rest. Later runs
    merge everything in the source, whether that is the full log or an incremental delivery.
    """
    audit_log = open_tables(spark, source)["audit_log"]
    history = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/kyc_field_history",
        Split.by_id("client_id"),
    )
    if not history.exists:
        cutoff = literal(add_months(as_of, -1))
        merge_audit_delivery(history, audit_log.filter(f"changed_at < {cutoff}"))
        audit_log = audit_log.filter(f"changed_at >= {cutoff}")
    return merge_audit_delivery(history, audit_log).read()
