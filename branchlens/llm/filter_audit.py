"""Measure what each filter in a pipeline removes, for every possible filter order.

The rows removed after a given step depend on which filters have run, not on their order. Filters are therefore evaluated
once, and each part stores a sorted posting list of the rows that fail each filter, bucketed by row id range. Within a
range, galloping merges compute the union of the lists for every filter subset and subtract it from the lists of flagged
rows. The counts are summed across ranges, and each step of each order is the difference between two of those sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.sql import to_columns, literal
from branchlens.llm.documents import (
    WORD_PATTERN,
    id_and_text_columns,
    read_documents,
    read_labels,
)
from branchlens.llm.posting_lists import difference, union
from branchlens.llm.shuffles import get_shuffle_partitions
from branchlens.operators.joins import join_skewed_summary
from branchlens.sources.scratch import stage

# The number of orders grows factorially: seven filters already have 5,040 permutations.
MAX_FILTERS = 7

_WORDS_SQL = f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)"

# Failure conditions of the default filters: too short, too repetitive, too much uppercase, or contains special symbols.
TEXT_FILTERS = {
    "A": f"size({_WORDS_SQL}) < 200",
    "B": f"100L * size(array_distinct({_WORDS_SQL})) < 50L * size({_WORDS_SQL})",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": f"text RLIKE {literal('[#$%&*|]')}",
}
DUPLICATE_FILTER = "E"


def evaluate_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, source (as ``part``), a failure flag per default filter, ``good`` and ``toxic``.

    A row fails ``DUPLICATE_FILTER`` if a row with a smaller id, in any part, has identical text. A null text or source
    is treated as empty, and null ids sort last. Rows tied for the smallest id all pass. An id is ``good`` or ``toxic``
    if any of its ``labels`` has ``quality`` or ``toxic`` equal to 1, respectively; a null id is unlabelled.
    """
    texts = docs.select(*id_and_text_columns(), F.expr("coalesce(source, '') AS part"))
    filter_exprs = (
        f"{condition} AS {name}" for name, condition in TEXT_FILTERS.items()
    )
    evaluated = stage(
        texts.selectExpr(
            "doc_id", "part", "unhex(sha2(text, 256)) AS content", *filter_exprs
        ),
        "judged",
    )
    # Including doc_id in the join key spreads a text's duplicates across tasks, which avoids skew.
    originals = evaluated.groupBy("content").agg(
        *to_columns("min(doc_id) AS doc_id", "TRUE AS original")
    )
    labels_by_doc = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        *to_columns("any(quality = 1) AS good", "any(toxic = 1) AS toxic")
    )
    joined = join_skewed_summary(
        join_skewed_summary(evaluated, originals, ["content", "doc_id"], "left"),
        label_flags,
        ["doc_id"],
        "left",
    )
    flag_exprs = (
        f"original IS NULL AS {DUPLICATE_FILTER}",
        "good IS TRUE AS good",
        "toxic IS TRUE AS toxic",
    )
    return joined.selectExpr("doc_id", "part", *TEXT_FILTERS, *flag_exprs)


def build_posting_lists(
    filter_results: DataFrame,
    filter_cols: Sequence[str],
    label_cols: Sequence[str] = (),
    range_rows: int = 1 << 16,
) -> DataFrame:
    """Return the ``total`` row count and the ``failing`` and ``marked`` posting lists per ``part`` and ``id_range``.

    The lists hold surrogate row ids, so the input ids may be null or duplicated. No list is longer than ``range_rows``.
    """
    flags = [
        F.col(name).alias(f"flag{i}")
        for i, name in enumerate([*filter_cols, *label_cols])
    ]
    indexed = stage(
        filter_results.select(
            "part", *flags, F.monotonically_increasing_id().alias("id")
        ),
        "numbered",
    )
    list_exprs = [
        f"sort_array(collect_list(id) FILTER (WHERE flag{i}))"
        for i in range(len(flags))
    ]
    exprs_by_col = {
        "failing": list_exprs[: len(filter_cols)],
        "marked": list_exprs[len(filter_cols) :],
    }
    agg_exprs = (
        f"CAST(array({', '.join(exprs)}) AS ARRAY<ARRAY<LONG>>) AS {name}"
        for name, exprs in exprs_by_col.items()
    )
    by_range = indexed.groupBy(*to_columns("part", f"id DIV {range_rows} AS id_range"))
    # Repartition explicitly: the lists are small in bytes, so Spark would coalesce millions of rows' worth into one task.
    return by_range.agg(*to_columns("count(*) AS total", *agg_exprs)).repartition(
        get_shuffle_partitions(filter_results)
    )


def _count_remaining_per_subset(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each id range, count the rows remaining after each filter subset, first overall and then per label.

    Filter subsets are indexed by bitmask.
    """
    for batch in batches:
        counts = []
        for row_idx in range(len(batch)):
            total, failing, marked = (
                batch[column][row_idx].as_py()
                for column in ("total", "failing", "marked")
            )
            subset_counts = []
            for mask in range(1 << len(failing)):
                removed_ids = union(
                    [ids for bit, ids in enumerate(failing) if mask >> bit & 1]
                )
                subset_counts.append(
                    [
                        total - len(removed_ids),
                        *(len(difference(ids, removed_ids)) for ids in marked),
                    ]
                )
            counts.append(list(zip(*subset_counts, strict=True)))
        yield pa.record_batch(
            [batch["part"], pa.array(counts, pa.list_(pa.list_(pa.int64())))],
            ["part", "counts"],
        )


def audit_filters(
    filter_results: DataFrame,
    filter_cols: Sequence[str],
    label_cols: Sequence[str] = (),
    range_rows: int = 1 << 16,
) -> DataFrame:
    """Return removal counts for every ``part``, ``filter_order`` and ``step``, including steps that remove nothing.

    ``filter_cols`` names the boolean columns of ``filter_results`` that are true where a row fails. ``label_cols`` names
    the boolean labels whose losses are counted. All counts are computed within the part:

    - ``kept``: rows remaining after the step;
    - ``removed``: rows removed by the step;
    - ``redundant``: rows that fail the step's ``filter`` but were removed earlier;
    - ``unique_fails``: rows that fail only that filter;
    - ``<label>_lost``: rows with the label that the step removes;
    - ``shapley``: rows removed by that filter, summed over all orders. Divide by the number of orders for its Shapley value.

    A null filter result passes, a null label is treated as false, and a null part forms its own group. Duplicate rows
    are counted separately, other columns are ignored, and empty input gives empty output. ``range_rows`` limits the
    size of each merge and does not affect the result.
    """
    if (
        not 1 <= len(set(filter_cols)) == len(filter_cols) <= MAX_FILTERS
        or range_rows < 1
    ):
        raise ValueError(
            f"Audit 1 to {MAX_FILTERS} different filters, in ranges of at least one row."
        )
    num_filters = len(filter_cols)
    full_mask = (1 << len(filter_cols)) - 1
    postings = build_posting_lists(filter_results, filter_cols, label_cols, range_rows)
    range_counts = postings.mapInArrow(
        _count_remaining_per_subset,
        f"part {dict(postings.dtypes)['part']}, counts array<array<long>>",
    )
    sum_exprs = (
        f"array({', '.join(f'sum(counts[{count_idx}][{mask}])' for mask in range(full_mask + 1))}) AS left{count_idx}"
        for count_idx in range(1 + len(label_cols))
    )
    orders_sql = ", ".join(
        f"array({', '.join(map(str, order))})"
        for order in permutations(range(num_filters))
    )
    names_sql = f"array({', '.join(map(literal, filter_cols))})"
    prior_mask_sql = "aggregate(slice(numbers, 1, at), 0, (chosen, other) -> chosen | shiftleft(1, other))"
    steps = (
        range_counts.groupBy("part")
        .agg(*to_columns(*sum_exprs))
        .selectExpr("*", f"explode(array({orders_sql})) AS numbers")
        .selectExpr("*", "posexplode(numbers) AS (at, number)")
        .selectExpr("*", f"{prior_mask_sql} AS earlier", "shiftleft(1, number) AS own")
    )

    def removed_sql(prior_mask: str, count_idx: int = 0) -> str:
        return f"(left{count_idx}[{prior_mask}] - left{count_idx}[{prior_mask} | own])"

    return steps.selectExpr(
        "part",
        f"transform(numbers, other -> {names_sql}[other]) AS filter_order",
        "at + 1 AS step",
        f"{names_sql}[number] AS filter",
        "left0[earlier | own] AS kept",
        f"{removed_sql('earlier')} AS removed",
        f"{removed_sql('0')} - {removed_sql('earlier')} AS redundant",
        f"{removed_sql(f'({full_mask} ^ own)')} AS unique_fails",
        *(
            f"{removed_sql('earlier', count_idx)} AS `{label}_lost`"
            for count_idx, label in enumerate(label_cols, start=1)
        ),
        f"sum({removed_sql('earlier')}) OVER (PARTITION BY part, number) AS shapley",
    )


def filter_interaction_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the rows and labelled documents that the five default filters remove, per source and filter order."""
    filter_results = evaluate_filters(
        read_documents(spark, source), read_labels(spark, source)
    )
    steps = audit_filters(
        filter_results, [*TEXT_FILTERS, DUPLICATE_FILTER], ["good", "toxic"]
    )
    return steps.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )
