"""Skew-resistant ranking and window operations for groups that may be too large for a single task.

Sort orders are lists of terms such as ``"trade_date"`` or ``"gross_amount DESC"``; nulls always sort lowest. Sorting
is fastest when the highest-cardinality key comes first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, to_sort_columns
from branchlens.operators.joins import join_staged
from branchlens.sources.scratch import stage


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    With a literal limit, each map task keeps only ``n`` rows per group before the shuffle, so no task receives all of
    a skewed group. Spark does this only up to ``windowGroupLimitThreshold``; larger limits use range partitioning.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = (
            OrderedGroups(df, keys, order).numbered("_place").filter(f"_place <= {n}")
        )
        return ranked.selectExpr(
            "* EXCEPT (_place)", f"CAST(_place AS INT) AS {rank_col}"
        )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_best").drop("_best")


class OrderedGroups:
    """Range-partitioned, sorted rows for computing row numbers and previous values within groups.

    A window function would send each entire group to one task. Instead, a range shuffle splits the sorted rows into
    similarly sized partitions (slices) regardless of group boundaries, and only per-partition summaries are exchanged.
    The partitions are staged because their sampled bounds must stay the same across later steps and task retries.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        sort_cols = to_sort_columns([*keys, *order])
        key_fields = ", ".join(f"{key} AS key{index}" for index, key in enumerate(keys))
        partitioned = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _row",
            )
        )
        self._keys = list(keys)
        self._columns = df.columns
        self._group = f"struct({key_fields}) AS _group"
        self._slices = stage(partitioned, "slices")

    def numbered(
        self, rank_col: str, counts: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Add each row's 1-based row number within its group as ``rank_col``.

        ``counts`` maps extra column names to subsets of the keys. Each column holds the row count over its subset.
        """
        counts = counts or {}
        df = self._slices.selectExpr("*", self._group)
        group_stats = df.groupBy("_slice", "_group").agg(
            *to_columns("count(*) AS _size", "max(_row) AS _last")
        )
        offsets = group_stats.selectExpr(
            "_slice",
            "_group",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _slice) - _last AS _shift",
            *(
                f"sum(_size) OVER (PARTITION BY {self._fields(keys)}) AS {name}"
                for name, keys in counts.items()
            ),
        )
        with_offsets = join_staged(df, offsets, ["_slice", "_group"])
        return with_offsets.selectExpr(
            *self._columns, f"_row + _shift AS {rank_col}", *counts
        )

    def with_previous(self, value_expr: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the last non-null ``value_expr`` among the preceding rows of each row's group."""
        projection = ("*", self._group, f"{value_expr} AS _value")
        # Only the first group in a partition can have rows in earlier partitions.
        by_partition = self._slices.selectExpr(*projection).groupBy("_slice")
        boundaries = by_partition.agg(
            *to_columns(
                "min_by(_group, _row) AS head",
                "max_by(struct(_group, _value), _row) FILTER (WHERE _value IS NOT NULL) AS tail",
            )
        )
        forward_fill = (
            "last(_value, TRUE) OVER (PARTITION BY _group ORDER BY _slice, _end)"
        )
        carryover = (
            boundaries.selectExpr(
                "_slice",
                "stack(2, 0, head, NULL, 1, tail._group, tail._value) AS (_end, _group, _value)",
            )
            .selectExpr("_slice", "_group", "_end", f"{forward_fill} AS _inherited")
            .filter("_end = 0")
        )
        window_keys = [*self._keys, "_slice"]
        window = f"PARTITION BY {', '.join(window_keys)} ORDER BY _row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        with_local_previous = (
            self._slices.repartition(*to_columns(*window_keys))
            .selectExpr(*projection)
            .selectExpr("*", f"last(_value, TRUE) OVER ({window}) AS _earlier")
        )
        joined = join_staged(
            with_local_previous, carryover, ["_slice", "_group"], "left"
        )
        return joined.selectExpr(
            *self._columns, f"coalesce(_earlier, _inherited) AS {output_col}"
        )

    def _fields(self, keys: Sequence[str]) -> str:
        return ", ".join(f"_group.key{self._keys.index(key)}" for key in keys)
