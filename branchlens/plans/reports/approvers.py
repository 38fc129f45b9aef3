"""The directory of first-tier approvers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.approvals import get_branch_grants
from branchlens.operators.joins import join_lookup
from branchlens.sources.saved import SavedTable
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import DealerTables, Source, open_tables

SORT_COLUMNS = ("branch_code", "branch_type", "approver_user_id", "approver_rep_id")


def build_approver_directory(tables: DealerTables) -> DataFrame:
    """Return one row per valid grant, without deduplicating, so that duplicate grants stay visible."""
    grants = get_branch_grants(tables["approver_grants"], tables["staff_users"])
    return join_lookup(grants, tables["branches"], "branch_id").selectExpr(
        "branch_id",
        "dealer_id",
        "region_id",
        "branch_code",
        "branch_type",
        "branch_name",
        "parent_name",
        "parent_code",
        "branch_status",
        "manager_name",
        "manager_code",
        "dealer_code",
        "region_code",
        "user_id AS approver_user_id",
        "branch_id AS approver_branch_id",
        "is_primary",
        "rep_id AS approver_rep_id",
        "approver_name",
    )


def approver_directory(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """List every branch with its first-tier approvers and the reps they may approve for."""
    directory = build_approver_directory(open_tables(spark, source)).orderBy(
        *SORT_COLUMNS
    )
    return (
        SavedTable(spark, f"{resolve_output_folder(spark, output)}/approver_directory")
        .replace(directory)
        .read()
    )
