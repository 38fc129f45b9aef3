"""Detect gaps in the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.history import FIELD_KEYS, get_field_changes
from branchlens.operators.ranking import OrderedGroups
from branchlens.sources.tables import Source, open_tables

_CHANGE_COLUMNS = ("changed_at", "event_id", "old_value", "new_value")


def audit_trail_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find changes whose old value differs from the last logged value, which suggests an edit bypassed the log.

    The comparison is case-sensitive, treats null and blank as equal, and ignores trailing spaces.
    """
    changes = get_field_changes(open_tables(spark, source)["audit_log"]).distinct()
    return (
        OrderedGroups(changes, FIELD_KEYS, _CHANGE_COLUMNS)
        .with_previous("struct(event_id, new_value)", "previous")
        .filter(
            "previous IS NOT NULL AND coalesce(rtrim(old_value), '') <> coalesce(rtrim(previous.new_value), '')"
        )
        .selectExpr(
            *FIELD_KEYS,
            *_CHANGE_COLUMNS,
            "previous.event_id AS previous_event_id",
            "previous.new_value AS previous_value",
        )
    )
