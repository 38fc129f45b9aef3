"""Branch, client and plan dimensions used by a review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.joins import join_lookup
from branchlens.operators.profiles import (
    client_profiles,
    plan_profiles,
    get_rep_tax_ids,
)
from branchlens.operators.scope import resolve_scope
from branchlens.period import DEFAULT_AS_OF
from branchlens.sources.tables import Source, open_tables


def branch_scope(
    spark: SparkSession, source: Source, *, override: str = "N"
) -> DataFrame:
    """Map each branch to its review group, or to null if no review covers it."""
    branches = open_tables(spark, source)["branches"]
    members = resolve_scope(branches, override=override).members.drop("branch_code")
    return join_lookup(
        branches.selectExpr("branch_id", "branch_code"), members, "branch_id", "left"
    )


def client_kyc_profile(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each client's display name, age and KYC answers, with a flag for advisor-owned accounts."""
    tables = open_tables(spark, source)
    advisor_tax_ids = (
        get_rep_tax_ids(tables["reps"])
        .distinct()
        .selectExpr("tax_id", "TRUE AS of_advisor")
    )
    investors = join_lookup(tables["investors"], advisor_tax_ids, "tax_id", "left")
    return client_profiles(
        investors, tables["code_labels"], as_of, "of_advisor IS TRUE AS advisor_owned"
    )


def plan_kyc_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plan's latest time horizon, with its risk and goal percentages pivoted into columns."""
    tables = open_tables(spark, source)
    return plan_profiles(tables["plans"], tables["code_labels"])
