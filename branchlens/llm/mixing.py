"""Mix sources according to target weights, with exact word budgets.

Each source's budget consists of a number of full epochs plus a remainder. Its documents are range-partitioned and sorted
by a pseudorandom hash key, and the remainder is taken from the start of that order using a distributed prefix sum of
document sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import fsum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.sql import to_columns, literal
from branchlens.llm.documents import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    read_documents,
    row_key,
    join_documents,
    replace_text,
)
from branchlens.operators.joins import join_skewed_summary
from branchlens.operators.ranking import OrderedGroups
from branchlens.sources.scratch import stage

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_WORD_WITH_SPACE_PATTERN = rf"[\x20\x09-\x0D]*+(?:{WORD_PATTERN})?"


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``, which must also have a ``source`` column.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total budget, ``share`` times the corpus word count, is split by
    weight. Each source is capped at ``max_epochs`` times its size; any excess is redistributed to the other sources by
    weight, or dropped if none can absorb it.

    Returns ``row_key``, ``doc_id``, ``source``, ``size`` (word count; 0 for a null or blank text), the source's
    ``source_size`` and ``target``, and ``taken``, which includes repeats and sums to each source's rounded target. A null
    source forms its own group, duplicate rows are counted separately, and the plan is independent of row order.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and at least one epoch must be allowed."
        )
    doc_sizes = docs.select(
        row_key(docs),
        "doc_id",
        "source",
        F.expr(f"bigint(regexp_count({TEXT_OR_EMPTY}, {literal(WORD_PATTERN)}))").alias(
            "size"
        ),
    )
    # The serial column is only a tiebreaker, so that range partitioning can split large groups of identical rows.
    keyed = doc_sizes.withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), "row_key"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    sort_cols = ["source", "draw", "row_key", "serial"]
    partitioned = (
        stage(keyed, "sizes")
        .repartitionByRange(*sort_cols)
        .withColumn("slice", F.spark_partition_id())
    )
    # Range bounds are sampled, so stage the result to keep partition ids stable across later steps and task retries.
    slices = stage(partitioned, "slices")

    slice_sizes = slices.groupBy("source", "slice").agg(
        *to_columns("sum(size) AS run_size")
    )
    source_sizes = slice_sizes.groupBy("source").agg(
        *to_columns("sum(run_size) AS source_size")
    )
    slice_offsets = slice_sizes.selectExpr(
        "*",
        "sum(run_size) OVER (PARTITION BY source ORDER BY slice) - run_size AS run_start",
    )
    budgets = stage(
        join_skewed_summary(
            slice_offsets,
            compute_source_targets(source_sizes, weights, share, max_epochs),
            ["source"],
        ),
        "budgets",
    )

    local_offset_expr = f"sum(size) OVER (PARTITION BY source, slice ORDER BY {', '.join(sort_cols[1:])}) - size"
    with_offsets = join_skewed_summary(
        slices.selectExpr("*", f"{local_offset_expr} AS in_run"),
        budgets,
        ["source", "slice"],
    )
    budget_expr = "bigint(round(target))"
    epoch_size_expr = "greatest(source_size, 1)"
    partial_epoch_expr = f"greatest(least({budget_expr} % {epoch_size_expr} - run_start - in_run, size), 0)"
    taken_expr = (
        f"{budget_expr} DIV {epoch_size_expr} * size + {partial_epoch_expr} AS taken"
    )
    return with_offsets.selectExpr(
        "row_key", "doc_id", "source", "size", "source_size", "target", taken_expr
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to a table with one row per ``source`` and its ``source_size``.

    Uses water-filling: each iteration redistributes the budget left by capped sources among the uncapped ones, until the
    words per unit of weight stop increasing. Only totals per distinct weight are collected to the driver, so there can
    be as many sources as documents.
    """
    weighted = stage(
        _with_weights(sources, weights).selectExpr(
            "*", f"{max_epochs} * source_size AS cap"
        ),
        "sources",
    )
    by_weight = weighted.groupBy("weight")
    words_per_weight = 0.0
    while True:
        quota_expr = f"weight * {literal(words_per_weight)}"
        agg_exprs = (
            "sum(source_size) AS size",
            f"sum(IF(cap > {quota_expr}, 0, cap)) AS capped",
            f"count_if(cap > {quota_expr}) AS open",
        )
        totals = by_weight.agg(*to_columns(*agg_exprs)).collect()
        remaining_budget = share * sum(row.size for row in totals) - sum(
            row.capped for row in totals
        )
        uncapped_weight = fsum(row.weight * row.open for row in totals)
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return weighted.selectExpr(
                "source", "source_size", f"least(double(cap), {quota_expr}) AS target"
            )
        words_per_weight = remaining_budget / uncapped_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        when_clauses = (
            f"WHEN source <=> {literal(name)} THEN {literal(value)}"
            for name, value in zip(weights, values)
        )
        return sources.selectExpr(
            "*", f"CASE {' '.join(when_clauses)} ELSE 0D END AS weight"
        )
    ordered_sources = OrderedGroups(
        sources.selectExpr("*", "0 AS corpus"), ["corpus"], ["isnull(source)", "source"]
    )
    weight_expr = f"array({', '.join(map(literal, values))})[int((turn - 1) % {len(values)})] AS weight"
    return ordered_sources.numbered("turn").selectExpr(*sources.columns, weight_expr)


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with the columns of ``docs`` and one row per occurrence of a document.

    A source's budget may run out partway through a document. That occurrence is truncated after its last sampled word,
    and ``n_chars`` is updated if the column exists. Documents with no words are dropped.
    """
    plan = (
        plan_mix(docs, weights, share, max_epochs, seed)
        .filter("taken > 0")
        .select("row_key", "size", "taken")
    )
    occurrences = join_documents(docs, plan).selectExpr(
        "row", "size", "explode(sequence(taken, 1L, -size)) AS wanted"
    )
    words_expr = f"regexp_extract_all(row.text, {literal(_WORD_WITH_SPACE_PATTERN)}, 0)"
    return replace_text(
        occurrences,
        F.expr(f"array_join(slice({words_expr}, 1, int(wanted)), '')"),
        where=F.expr("wanted < size"),
    )


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights 5, 2, 1 assigned round-robin."""
    return plan_mix(read_documents(spark, source)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
