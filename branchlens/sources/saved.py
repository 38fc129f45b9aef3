"""Versioned result tables with atomic commits.

Overwriting Parquet in place corrupts the table if a job fails partway. Instead, each change is written to a new
directory and committed by a small version file that lists the directories making up the table::

    <location>/data/<write id>/<partition column>=<partition value>/*.parquet
    <location>/versions/00000001.json

This module never deletes data, so every issued report is retained. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchlens.functions.sql import to_columns, to_sort_columns
from branchlens.functions.values import trunc_to_month
from branchlens.sources.files import FileSystem
from branchlens.sources.sizes import is_broadcastable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this many partitions, skip the shuffle and let every task write a file to each partition.
_SMALL_PARTITION_COUNT = 4

# In incrementally updated tables, this column is 1 for an inserted row and -1 for a retraction.
WEIGHT_COLUMN = "_weight"


@dataclass(frozen=True)
class Split:
    """A partition column name (``label``) and the SQL ``expression`` that computes its value."""

    label: str
    expression: str

    @classmethod
    def by_month(cls, column: str) -> Split:
        return cls("month", trunc_to_month(column))

    @classmethod
    def by_id(cls, column: str, block: int = 1 << 22, num_buckets: int = 1024) -> Split:
        """Assign blocks of consecutive ids to buckets round-robin, so that recent ids fall into few buckets."""
        return cls("bucket", f"pmod({column} DIV {block}, {num_buckets})")

    @property
    def part(self) -> str:
        """SQL expression for a row's partition value. Nulls and empty strings map to the same partition."""
        return f"coalesce(CAST({self.expression} AS STRING), '')"


PARTITION_BY_GROUP = Split("group", "group_code")
PARTITION_BY_BRANCH = Split("branch", "branch_code")


class SavedTable:
    """A versioned result table at ``location``, opened at its latest version unless ``version`` is given.

    Writers specify the partitioning (``split``) and the sort ``order`` within each partition, which holds across its
    files in filename order; readers need neither. Every write accepts metadata as keyword ``notes``, such as
    parameters or a high-water mark, which is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        split: Split | None = None,
        order: Sequence[str] = (),
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.split = split
        self.order = tuple(order)
        self._files = FileSystem(spark, self.location)
        self.version = version or self._newest_version()
        self._state = {"parts": {}, "notes": {}}
        if self.exists:
            self._state = json.loads(
                self._files.read_text(self._version_file(self.version))
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """This version's commit metadata. Use ``notes_of`` for partitions that this version did not modify."""
        return self._state["notes"]

    def notes_of(self, partition: object) -> dict[str, Any]:
        """Return the metadata of the last commit that modified a partition, such as the period of a group's report."""
        version = int(
            self._state["parts"][str(partition)][-1].removeprefix("data/")[:8]
        )
        return SavedTable(self.spark, self.location, version=version).notes

    @property
    def parts(self) -> list[str]:
        """The values of the non-empty partitions."""
        return list(self._state["parts"])

    def folders(self, parts: Iterable[object] | None = None) -> list[str]:
        """Return the Parquet directories of the given partitions, or of the whole table."""
        dirs_by_partition = self._state["parts"]
        partitions = (
            dirs_by_partition if parts is None else dict.fromkeys(map(str, parts))
        )
        return [
            f"{self.location}/{directory}"
            for partition in partitions
            for directory in dirs_by_partition.get(partition, ())
        ]

    def superseded(self) -> list[str]:
        """List directories of earlier or failed writes unreferenced by this version, for a retention job to delete."""
        active_write_ids = {
            directory.split("/")[1]
            for dirs in self._state["parts"].values()
            for directory in dirs
        }
        earlier_write_ids = (
            name
            for name in self._files.names(f"{self.location}/data")
            if int(name[:8]) < self.version
        )
        return [
            f"{self.location}/data/{name}"
            for name in earlier_write_ids
            if name not in active_write_ids
        ]

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions (months, groups or buckets)."""
        return self.standing(self.entries(parts))

    def read_in_order(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read rows sorted by partition and then by the writer's sort order, if any. ``read`` guarantees no order."""
        sort_exprs = [
            expr
            for expr in (self._state.get("split"), *self._state.get("order", ()))
            if expr
        ]
        return (
            self.read(parts).orderBy(*to_sort_columns(sort_exprs))
            if self._state.get("order")
            else self.read(parts)
        )

    def standing(self, entries_df: DataFrame) -> DataFrame:
        """Return the rows of ``entries_df`` that have not been retracted, without the weight column."""
        has_revisions = (
            WEIGHT_COLUMN in entries_df.columns and not self._state["only_write"]
        )
        return (cancel_retractions(entries_df) if has_revisions else entries_df).drop(
            WEIGHT_COLUMN
        )

    def entries(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the rows as stored, without applying retractions."""
        if not self.exists:
            raise FileNotFoundError(f"No finished table at {self.location}")
        reader = self.spark.read.schema(StructType.fromJson(self._state["schema"]))
        single_write_dir = parts is None and self._state["only_write"]
        paths = (
            [f"{self.location}/{single_write_dir}"]
            if single_write_dir
            else self.folders(parts)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Collect the distinct partition values of ``df``: one short string per month, group or bucket."""
        if self.split is None:
            return None
        return [
            partition
            for (partition,) in df.selectExpr(self.split.part).distinct().collect()
        ]

    def replace(
        self, df: DataFrame, parts: Iterable[object] | None = None, **notes: Any
    ) -> SavedTable:
        """Overwrite the whole table, or the given partitions, with ``df``. Those that receive no rows are cleared."""
        replaced_partitions = set(
            self._state["parts"] if parts is None else map(str, parts)
        )
        retained_partitions = {
            partition: dirs
            for partition, dirs in self._state["parts"].items()
            if partition not in replaced_partitions
        }
        return self._publish(
            df,
            retained_partitions,
            notes,
            few_parts=parts is not None
            and len(replaced_partitions) <= _SMALL_PARTITION_COUNT,
        )

    def append(self, df: DataFrame, **notes: Any) -> SavedTable:
        """Append ``df`` without rewriting existing data."""
        return self._publish(df, self._state["parts"], notes)

    def merge(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> SavedTable:
        """Rewrite only the affected partitions, applying ``combine`` to the union of their rows and ``batch_df``."""
        partitions = self.parts_of(batch_df)
        union_df = (
            self.read(partitions).unionByName(batch_df) if self.exists else batch_df
        )
        return self.replace(combine(union_df), partitions, **notes)

    def _publish(
        self,
        df: DataFrame,
        retained_partitions: dict[str, list[str]],
        notes: dict[str, Any],
        few_parts: bool = False,
    ) -> SavedTable:
        partition_expr = self.split and self.split.expression
        if retained_partitions and partition_expr != self._state["split"]:
            raise ValueError(
                f"{self.location} is split by {self._state['split']}; replace it whole to change that."
            )
        write_dir = f"data/{self.version + 1:08d}-{uuid4().hex[:8]}"
        dirs_by_partition = dict(retained_partitions)
        for partition, partition_dir in self._write(df, write_dir, few_parts).items():
            dirs_by_partition[partition] = [
                *dirs_by_partition.get(partition, ()),
                partition_dir,
            ]
        state = {
            "schema": df.schema.jsonValue(),
            "split": partition_expr,
            "order": self.order,
            "parts": dirs_by_partition,
            "only_write": None if retained_partitions else write_dir,
            "notes": notes,
        }
        state_json = json.dumps(state, default=str)
        self._files.publish_text(self._version_file(self.version + 1), state_json)
        self.version, self._state = self.version + 1, json.loads(state_json)
        return self

    def _write(self, df: DataFrame, write_dir: str, few_parts: bool) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping of partition value to relative path."""
        partition_columns = [self.split.label] if self.split else []
        if self.split:
            df = df.selectExpr("*", f"{self.split.part} AS `{self.split.label}`")
        if self.order:
            df = _sort_globally(
                df, [*(f"`{column}`" for column in partition_columns), *self.order]
            )
        elif self.split and not few_parts:
            df = _rebalance_by_partition(df, self.split.label)
        df.write.parquet(f"{self.location}/{write_dir}", partitionBy=partition_columns)
        if not self.split:
            return {"": write_dir}
        dir_names = self._files.names(f"{self.location}/{write_dir}")
        return {
            unquote(name.partition("=")[2]).replace(
                _NULL_PARTITION, ""
            ): f"{write_dir}/{name}"
            for name in dir_names
        }

    def _newest_version(self) -> int:
        version_files = self._files.names(f"{self.location}/versions")
        return int(version_files[-1].removesuffix(".json")) if version_files else 0

    def _version_file(self, version: int) -> str:
        return f"{self.location}/versions/{version:08d}.json"


def cancel_retractions(entries_df: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those whose inserts and retractions cancel out."""
    grouped = entries_df.groupBy(*entries_df.drop(WEIGHT_COLUMN).columns)
    return grouped.agg(
        *to_columns(f"int(sum({WEIGHT_COLUMN})) AS {WEIGHT_COLUMN}")
    ).filter(f"{WEIGHT_COLUMN} <> 0")


def _sort_globally(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, so that a table partition of any size is ordered across its files.

    Small inputs are still spread over all cores to create files in parallel.
    """
    num_partitions_arg = (
        [df.sparkSession.sparkContext.defaultParallelism]
        if is_broadcastable(df)
        else []
    )
    return df.repartitionByRange(
        *num_partitions_arg, *to_sort_columns(order)
    ).sortWithinPartitions(*to_sort_columns(order))


def _rebalance_by_partition(df: DataFrame, partition_column: str) -> DataFrame:
    """Shuffle so that a small partition is written as one file and a large one is split across tasks."""
    if is_broadcastable(df):
        # No partition can be large here, and rebalancing would leave a single task to write every file.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df.hint("rebalance", partition_column)
