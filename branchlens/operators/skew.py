"""Salted joins for skewed data, where a few keys (e.g. a nominee client and their plans) dominate the larger table.

Adaptive query execution handles skew only when it is enabled, and only for some plan shapes. This module detects hot
keys up front, reading only the key columns. Each hot key is salted across as many tasks as it needs, and only the
matching rows of the other table are replicated. The choice of hot keys affects partitioning only, never the join
result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, log2

from pyspark.sql import DataFrame

from branchlens.functions.sql import Scalar, to_columns, case_when, literal, is_in
from branchlens.operators.joins import join_lookup
from branchlens.sources.sizes import is_broadcastable

# A salt bucket holds at most the average number of rows per task divided by this value.
_SALT_BUCKETS_PER_TASK = 4

# Expected sample count of a key at the threshold share, which keeps the estimation error to a few percent.
_SAMPLES_PER_HOT_KEY = 1000

# Lower bound on the hot key threshold, so that at most about 20,000 keys are inlined into a query plan.
MIN_HOT_KEY_SHARE = 0.00005


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``key_column`` and non-null ``key_value``. The key columns must share a type."""
    stack_args = ", ".join(f"{literal(key)}, {key}" for key in keys)
    key_values = df.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (key_column, key_value)"
    ).dropna()
    return key_values.groupBy(*key_values.columns).agg(
        *to_columns("count(*) AS row_count")
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> dict[str, dict[Scalar, float]]:
    """For each key column, return the values found in more than ``min_share`` of the rows, with their estimated shares.

    As with range partition bounds, the estimates come from a sample, so the cost does not grow with key cardinality.
    The cutoff is five standard errors below ``min_share`` to avoid false negatives, so values slightly below the
    threshold may also be returned.
    """
    total_rows = df.count()
    min_share = max(min_share, MIN_HOT_KEY_SHARE)
    hot_keys = {key: {} for key in keys}
    if sample_size := min(total_rows, _SAMPLES_PER_HOT_KEY / min_share):
        counts = count_rows_per_key(df.sample(sample_size / total_rows, seed=0), keys)
        for key, value, count in counts.filter(
            f"row_count > {0.84 * min_share * sample_size}D"
        ).collect():
            hot_keys[key][value] = count / sample_size
    return hot_keys


def compute_salt_buckets(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, dict[Scalar, int]]:
    """For each lookup's join key, return the hot values in ``df`` and the number of salt buckets each needs.

    Skew detection is skipped for lookups small enough to broadcast, and when ``df`` is too small to overload a task.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not is_broadcastable(lookup)
    ]
    max_share = 1 / (
        _SALT_BUCKETS_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys = (
        find_hot_keys(df, shuffle_keys, max_share)
        if shuffle_keys and not is_broadcastable(df)
        else {}
    )
    # Round bucket counts up to powers of two to keep the CASE expression in the salted join short.
    return {
        key: {
            value: 1 << ceil(log2(share / max_share))
            for value, share in hot_keys.get(key, {}).items()
            if share > max_share
        }
        for key in lookups
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    buckets: Mapping[Scalar, int],
    row_id: str,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, salting hot keys by a hash of ``row_id``.

    ``buckets`` maps each hot key value to its number of salt buckets.
    """
    if not buckets:
        return join_lookup(df, lookup, [key, *also_on])
    values_by_count = {
        count: [value for value in buckets if buckets[value] == count]
        for count in sorted({*buckets.values()})
    }
    count = case_when(
        {count: is_in(key, values) for count, values in values_by_count.items()},
        otherwise=1,
    )
    salted = df.selectExpr("*", f"int(pmod(xxhash64({row_id}), {count})) AS _piece")
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {count} - 1)) AS _piece")
    return salted.join(replicated, [key, *also_on, "_piece"]).drop("_piece")


def join_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to each dimension on its key, in the given order, salting hot keys to spread them across tasks.

    Hot keys are detected in ``df``, or in ``like`` if given: a cheaper DataFrame with a similar key distribution.
    """
    salt_buckets = compute_salt_buckets(df if like is None else like, dimensions)
    for key, dimension in dimensions.items():
        df = salted_join(df, dimension, key, salt_buckets[key], row_id)
    return df
