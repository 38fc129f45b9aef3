"""Join helpers for broadcast, skewed, bucketed and semi joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators.bloom import split_by_bloom_filter
from branchlens.sources.scratch import stage
from branchlens.sources.sizes import is_broadcastable
from branchlens.sources.tables import DealerTables


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source tables of ``df`` are small; otherwise leave it to a shuffle join.

    Spark's own estimate multiplies the sizes of joined tables, so it would shuffle all trades to join a few branches.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if small. The lookup must have no more rows than its source tables."""
    return df.join(_broadcast_if_small(lookup_df), on, how)


def join_staged(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a summary of large tables that is probably small, staging it if needed to see whether it can be broadcast."""
    return join_lookup(
        df,
        summary_df if is_broadcastable(summary_df) else stage(summary_df, "digest"),
        on,
        how,
    )


def join_skewed_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame that was just aggregated to one row per key, in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and a plain join
    would reuse the summary's partitioning instead. Null-safe equality requires a different partitioning, which adds a
    shuffle of the summary and also makes null keys match each other.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        _broadcast_if_small(summary_df.withColumnsRenamed(aliases)), condition, how
    ).drop(*aliases.values())


def join_bucketed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that are bucketed identically on the first of the ``keys``.

    Spark uses bucketing only if it covers all equi-join keys, so the remaining keys are compared with range predicates.
    """
    (bucket_key, *other_keys), aliases = keys, {key: f"_other_{key}" for key in keys}
    conditions = f"{bucket_key} = {aliases[bucket_key]}", *(
        f"{key} BETWEEN {aliases[key]} AND {aliases[key]}" for key in other_keys
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions))
    ).drop(*aliases.values())


def filter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``filter_df`` on ``keys`` (a left semi join).

    A small key set is broadcast, so ``df`` is not shuffled. For a larger one, a size-bounded Bloom filter is applied first,
    so the shuffle scales with the key set rather than the table. Callers that can tolerate false positives (all rows of
    some extra keys) can pass ``exact=False`` to avoid shuffling ``df`` at all.
    """
    keys_df = filter_df.selectExpr(*keys).dropna()
    if not is_broadcastable(keys_df):
        keys_df = stage(keys_df.distinct(), "subjects")
        if not is_broadcastable(keys_df):
            candidates_df, _ = split_by_bloom_filter(df, keys_df)
            return (
                join_skewed_summary(candidates_df, keys_df, keys, "left_semi")
                if exact
                else candidates_df
            )
    return df.join(F.broadcast(keys_df), list(keys), "left_semi").selectExpr(
        *df.columns
    )


def prefilter_tables(
    tables: DealerTables, selection_df: DataFrame, **join_keys: str
) -> DealerTables:
    """Return ``tables`` with each table given as ``table=key`` filtered to the rows that match a staged ``selection_df``.

    A small selection is broadcast and applied during the scan, so enriching it does not shuffle any of the large tables.
    """
    filtered_tables = {
        name: join_lookup(tables[name], selection_df, key, "left_semi")
        for name, key in join_keys.items()
    }
    return tables.replacing(**filtered_tables)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
