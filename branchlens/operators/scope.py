"""Resolve which branches a review covers.

A *scope* has one row per covered branch: ``branch_id``, ``branch_code``, the ``group_code`` under which it is
reviewed, and ``scope_source``. Gate thresholds and quotas are applied per ``group_code``, so one job can review a
single branch group or all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from branchlens.functions.sql import (
    to_columns,
    case_when,
    create_inline_table,
    map_codes,
    is_in,
)
from branchlens.functions.values import normalize_code, trim_to_null
from branchlens.operators.joins import join_lookup, filter_by_keys
from branchlens.sources.tables import DealerTables

BranchCodes = str | Sequence[str] | None

# Error codes for invalid review requests.
UNKNOWN_BRANCH = 50001
NO_PARENT = 50002
PARENT_NOT_MAIN = 50003
EMPTY_SCOPE = 50004
BAD_OVERRIDE = 50005
ERROR_MESSAGES = {
    UNKNOWN_BRANCH: "No branch has this code.",
    NO_PARENT: "This sub-branch names no parent, so it belongs to no group.",
    PARENT_NOT_MAIN: "The parent of this sub-branch is unknown or is not a main branch.",
    EMPTY_SCOPE: "No branch of this group is active.",
    BAD_OVERRIDE: "Give Y to review a branch alone or N to review its group.",
}


class RequestError(ValueError):
    """Raised for an invalid review request; ``code`` identifies the reason."""

    def __init__(self, code: int, invalid_value: str) -> None:
        super().__init__(f"Error {code} for {invalid_value!r}: {ERROR_MESSAGES[code]}")
        self.code = code


def build_group_scope(branches: DataFrame) -> DataFrame:
    """Map each active branch to its group.

    Any branch that is not a sub-branch is a group root, even if it is inactive. A sub-branch belongs to its parent's
    group, and is excluded if that parent is missing or is itself a sub-branch.
    """
    is_sub_branch = "branch_type <=> 'S'"
    roots = branches.filter(f"NOT {is_sub_branch}").selectExpr(
        "branch_code AS group_code"
    )
    members = branches.filter("branch_status = 'A'").selectExpr(
        "branch_id",
        "branch_code",
        f"IF({is_sub_branch}, nullif(parent_code, ''), branch_code) AS group_code",
        f"IF({is_sub_branch}, 'SUB_BRANCH', 'MAIN') AS scope_source",
    )
    return join_lookup(members, roots, "group_code", "left_semi")


def build_individual_scope(branches: DataFrame) -> DataFrame:
    """Map each branch to its own group, regardless of type or status."""
    return branches.selectExpr(
        "branch_code AS group_code",
        "branch_id",
        "branch_code",
        "'INPUT' AS scope_source",
    )


def select_branch_header(branches: DataFrame, role: str = "branch") -> DataFrame:
    """Select the five report header columns for a branch, or for a group's root branch with ``role="group"``."""
    return branches.selectExpr(
        f"branch_code AS {role}_code",
        f"branch_name AS {role}_name",
        f"branch_status AS {role}_status",
        f"manager_name AS {role}_manager",
        f"dealer_code AS {role}_dealer_code",
    )


def with_parent_branch(branches: DataFrame) -> DataFrame:
    """Trim ``parent_code`` and add ``parent_id`` and ``parent_type``, which are null if it matches no branch."""
    parents = branches.selectExpr(
        "branch_code AS parent_code",
        "branch_id AS parent_id",
        "branch_type AS parent_type",
    )
    trimmed = branches.selectExpr(
        "* EXCEPT (parent_code)", f"{trim_to_null('parent_code')} AS parent_code"
    )
    return join_lookup(trimmed, parents, "parent_code", "left")


def validate_requests(requests: DataFrame, branches: DataFrame) -> DataFrame:
    """Resolve each request (``branch_code``, ``override_flag``) to its root branch and scope size, or first error."""
    sizes = (
        build_group_scope(branches)
        .groupBy("group_code")
        .agg(*to_columns("CAST(count(*) AS INT) AS group_size"))
    )
    branch_lookup = with_parent_branch(branches).selectExpr(
        "branch_code",
        "branch_id",
        "branch_type",
        "parent_type",
        "IF(branch_type = 'S', parent_code, branch_code) AS group_code",
    )
    normalized = requests.selectExpr(
        f"{normalize_code('branch_code')} AS branch_code",
        "override_flag",
        f"{map_codes('upper(trim(override_flag))', {'Y': True, 'N': False})} AS alone",
    )
    error_expr = case_when(
        {
            BAD_OVERRIDE: "alone IS NULL",
            UNKNOWN_BRANCH: "branch_id IS NULL",
            NO_PARENT: "NOT alone AND group_code IS NULL",
            PARENT_NOT_MAIN: "NOT alone AND branch_type = 'S' AND NOT parent_type <=> 'M'",
            EMPTY_SCOPE: "NOT alone AND group_size IS NULL",
        }
    )
    resolved = join_lookup(
        join_lookup(normalized, branch_lookup, "branch_code", "left"),
        sizes,
        "group_code",
        "left",
    )
    return resolved.selectExpr("*", f"{error_expr} AS error_code").selectExpr(
        "branch_code",
        "override_flag",
        "error_code",
        "IF(error_code IS NULL, IF(alone, branch_code, group_code), NULL) AS root_code",
        "IF(error_code IS NULL, IF(alone, 1, group_size), NULL) AS scope_size",
        f"{map_codes('error_code', ERROR_MESSAGES)} AS message",
    )


@dataclass(frozen=True)
class Scope:
    """The branches covered by a review.

    When specific branches are requested, ``requested`` maps each code to its group, and ``groups``, ``branch_ids`` and
    ``branch_codes`` list the groups and their members.
    """

    members: DataFrame
    override: str
    groups: tuple[str, ...] | None = None
    branch_ids: tuple[int, ...] | None = None
    branch_codes: tuple[str, ...] | None = None
    requested: Mapping[str, str] | None = None

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``branch_id`` is in scope, and add ``group_code`` and ``branch_code``."""
        if self.branch_ids is not None:
            # Unlike the join, an IN filter is pushed down to the scan.
            df = df.filter(is_in("branch_id", self.branch_ids))
        return join_lookup(
            df,
            self.members.selectExpr("branch_id", "group_code", "branch_code"),
            "branch_id",
        )

    def restrict_by_code(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``branch_code`` is in scope, and add ``group_code``."""
        if self.branch_codes is not None:
            df = df.filter(is_in("branch_code", self.branch_codes))
        return join_lookup(
            df, self.members.selectExpr("branch_code", "group_code"), "branch_code"
        )

    def narrow(
        self, tables: DealerTables, scoped_df: DataFrame, **keys: str
    ) -> DealerTables:
        """Prefilter each table given as ``table=key`` to the key values in ``scoped_df``, before any shuffle.

        This keeps the cost proportional to the branches reviewed. Reviews of all branches gain nothing and skip it.
        """
        if self.groups is None:
            return tables
        return tables.replacing(
            **{
                name: filter_by_keys(tables[name], scoped_df, [key])
                for name, key in keys.items()
            }
        )


def resolve_scope(
    branches: DataFrame, requested: BranchCodes = None, override: str = "N"
) -> Scope:
    """Return the scope of the requested branch codes, or of all branches. Raise ``RequestError`` if one is invalid.

    With override N, a code selects its whole group; with Y, it selects only that branch.
    """
    flag = str(override).strip(" ").upper()
    if flag not in ("Y", "N"):
        raise RequestError(BAD_OVERRIDE, override)
    if requested is None:
        return Scope(
            (
                build_individual_scope(branches)
                if flag == "Y"
                else build_group_scope(branches)
            ),
            flag,
        )

    rows = [
        (code, flag)
        for code in ([requested] if isinstance(requested, str) else requested)
    ]
    if not rows:
        raise ValueError("Request at least one branch code, or None for all branches.")
    requests = create_inline_table(
        branches.sparkSession, rows, "branch_code", "override_flag"
    )
    results = validate_requests(requests, branches).collect()
    for result in results:
        if result.error_code:
            raise RequestError(result.error_code, result.branch_code)
    return build_scope_from_roots(
        branches, {result.branch_code: result.root_code for result in results}, flag
    )


def build_scope_from_roots(
    branches: DataFrame, roots: Mapping[str, str], override: str
) -> Scope:
    """Build the scope for validated requests, given a mapping from each requested code to its root branch code."""
    groups = tuple(sorted(set(roots.values())))
    members = resolve_scope(branches, None, override).members.filter(
        is_in("group_code", groups)
    )
    codes_by_id = dict(sorted(members.selectExpr("branch_id", "branch_code").collect()))
    return Scope(
        members,
        override,
        groups,
        tuple(codes_by_id),
        tuple(codes_by_id.values()),
        roots,
    )
