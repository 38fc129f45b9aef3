"""Adapter for the normalized back-office schema, where child records and code lookups are separate tables.

Tables not listed here are the same in the normalized and denormalized schemas. Column names follow ``schemas``.

- ``order_reviews`` and ``order_reviews_archive``: current and archived reviews, without the ``archived`` column.
- ``clients`` and ``client_profiles``: investors and their KYC answers, joined on ``client_id``.
- ``plans``: plans without their array columns, but with a ``profile_id``.
- ``plan_profiles``, ``plan_risks`` and ``plan_goals`` (keyed by ``profile_id``) and ``loans`` (keyed by ``plan_id``):
  the child tables that populate those arrays.
- ``fund_variants`` and ``funds``: variants and their funds, joined on ``fund_id``.
- ``trade_types``, ``plan_types`` and five more: one lookup table per code set, with its key and ``label``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, literal
from branchlens.sources import schemas
from branchlens.sources.footers import ALL_PARTITIONS
from branchlens.sources.tables import DealerTables

# Lookup table and key column for each code set.
_CODE_LISTS = {
    "TRADE": ("trade_types", "trade_code"),
    "PLAN": ("plan_types", "plan_code"),
    "RISK": ("risk_levels", "risk_code"),
    "ASSET": ("asset_classes", "asset_class"),
    "INCOME": ("income_bands", "income_code"),
    "WORTH": ("net_worth_bands", "net_worth_code"),
    "HORIZON": ("horizons", "horizon_code"),
}

# Child table and join key for each array column of a plan.
_PLAN_LISTS = {
    "profile_versions": ("plan_profiles", "profile_id"),
    "risk_mix": ("plan_risks", "profile_id"),
    "goal_mix": ("plan_goals", "profile_id"),
    "loans": ("loans", "plan_id"),
}

# Columns read from any of the source tables.
_USED_COLUMNS = {"profile_id"}.union(
    *schemas.TABLE_SCHEMAS.values(), *schemas.PLAN_ARRAY_SCHEMAS.values()
)


class NormalizedTables(DealerTables):
    """Denormalizes operational tables, from files or a catalog, into the twelve tables that the jobs read.

    Columns are cast to the declared types, but all files of a table must have the same schema for the columns read.
    """

    def __init__(self, operational_tables: DealerTables) -> None:
        super().__init__(
            operational_tables.spark,
            operational_tables.location,
            operational_tables.file_format,
        )
        self._operational = operational_tables

    def raw(self, table: str, folders: str = ALL_PARTITIONS) -> DataFrame:
        df = (
            self.as_stored(table)
            if folders == ALL_PARTITIONS
            else self._read(table, folders)
        )
        return schemas.cast_to_schema(df, table)

    def check(
        self,
        table: str,
        expected_types: Mapping[str, str] | None = None,
        folders: str = ALL_PARTITIONS,
    ) -> None:
        schemas.validate_schema(self.as_stored(table), table, expected_types)

    def folders(self, table: str) -> DataFrame | None:
        """Treat ``order_reviews`` as unpartitioned, as its current and archive tables may be partitioned differently."""
        return None if table == "order_reviews" else self._operational.folders(table)

    def as_stored(self, table: str) -> DataFrame:
        match table:
            case "order_reviews":
                return union_order_sources(
                    self._read("order_reviews"), self._read("order_reviews_archive")
                )
            case "investors":
                return self._read("clients").join(
                    self._read("client_profiles"), "client_id", "left"
                )
            case "fund_variants":
                return self._read("fund_variants").join(
                    self._read("funds"), "fund_id", "left"
                )
            case "plans":
                return reduce(self._with_list, _PLAN_LISTS, self._read("plans"))
            case "code_labels":
                return reduce(
                    lambda left, right: left.unionByName(right),
                    map(self._code_list, _CODE_LISTS),
                )
        return self._read(table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        raise ValueError(
            "Operational tables are updated in place and cannot be followed as a stream."
        )

    def _read(self, table: str, folders: str = ALL_PARTITIONS) -> DataFrame:
        df = self._operational.as_stored(table)
        used_types = {
            name.lower(): dtype
            for name, dtype in df.dtypes
            if name.lower() in _USED_COLUMNS
        }
        self._operational.check(table, used_types, folders)
        return df.filter(folders)

    def _with_list(self, plans_df: DataFrame, column: str) -> DataFrame:
        table, join_key = _PLAN_LISTS[column]
        collect_expr = f"collect_list(struct({', '.join(schemas.PLAN_ARRAY_SCHEMAS[column])})) AS {column}"
        arrays_df = (
            self._read(table)
            .filter(f"{join_key} IS NOT NULL")
            .groupBy(join_key)
            .agg(*to_columns(collect_expr))
        )
        return plans_df.join(arrays_df, join_key, "left")

    def _code_list(self, code_set: str) -> DataFrame:
        table, key = _CODE_LISTS[code_set]
        lookup_df = self._read(table)
        mnemonic_expr = (
            "mnemonic" if "mnemonic" in lookup_df.columns else "NULL AS mnemonic"
        )
        return lookup_df.selectExpr(
            f"{literal(code_set)} AS code_set",
            f"string({key}) AS code",
            "label",
            mnemonic_expr,
        )


def union_order_sources(current_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Union the current and archived order reviews, adding an ``archived`` flag to identify each row's source."""
    return current_df.selectExpr("*", "FALSE AS archived").unionByName(
        archive_df.selectExpr("*", "TRUE AS archived")
    )
