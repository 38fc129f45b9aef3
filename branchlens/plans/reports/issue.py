"""Write a report and read it back."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from branchlens.operators.scope import Scope
from branchlens.period import Period
from branchlens.sources.saved import PARTITION_BY_BRANCH, PARTITION_BY_GROUP, SavedTable
from branchlens.sources.scratch import resolve_output_folder


def publish_report(
    report: DataFrame,
    name: str,
    output: str | None,
    scope: Scope,
    period: Period,
    order: Sequence[str] = (),
    **notes: Any,
) -> DataFrame:
    """Write ``<output>/<name>`` partitioned by group or branch, and read back the rows in scope.

    A rerun overwrites only the requested partitions. The others keep their data and their metadata (period, policy
    and requested codes), which is available from ``SavedTable.notes_of``.
    """
    spark = report.sparkSession
    partition_spec = (
        PARTITION_BY_GROUP if "group_code" in report.columns else PARTITION_BY_BRANCH
    )
    partition_values = (
        scope.groups if partition_spec is PARTITION_BY_GROUP else scope.branch_codes
    )
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, output)}/{name}", partition_spec, order
    )
    notes |= {"period_from": period.start, "period_to": period.end}
    return table.replace(
        report,
        partition_values,
        override=scope.override,
        requested=scope.requested,
        **notes,
    ).read(partition_values)
