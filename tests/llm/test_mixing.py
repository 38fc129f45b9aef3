import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from branchlens.llm.mixing import (
    mix_report,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import make_docs_df, prose, split_words
from tests.support import to_multiset, to_records


def reference_capped_targets(sizes):
    """Compute per-source targets by repeatedly capping sources at three epochs and redistributing the remaining budget."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, sum(sizes.values())
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def skewed(spark):
    rng = random.Random(8)
    sources = rng.choices(
        ["a", "B", "c", "é", "z", None], [2, 1, 60, 25, 3, 9], k=300
    ) + ["blank"]
    return make_docs_df(
        spark,
        [prose(seed, rng.randint(0, 40)) for seed in range(300)] + [" "],
        sources=sources,
    )


def test_each_source_takes_full_epochs_then_partial_epoch_in_hash_order(as_if_large):
    plan_df = plan_mix(skewed(as_if_large)).withColumn(
        "draw", F.xxhash64(F.lit(0), "row_key")
    )
    by_source = defaultdict(list)
    for row in sorted(to_records(plan_df), key=lambda row: row["draw"]):
        by_source[row["source"]].append(row)
    targets = reference_capped_targets(
        {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    )

    for name, rows in by_source.items():
        remaining, taken = int(targets[name] + 0.5), Counter()
        for row in rows * 3:
            taken[row["doc_id"]] += min(remaining, row["size"])
            remaining -= min(remaining, row["size"])
        assert [(row["target"], row["taken"]) for row in rows] == [
            (pytest.approx(targets[name]), taken[row["doc_id"]]) for row in rows
        ]


def test_plan_depends_on_seed_but_not_partitioning(spark, as_if_large):
    plan = to_multiset(plan_mix(skewed(spark)))
    assert to_multiset(plan_mix(skewed(as_if_large).repartition(5))) == plan
    assert to_multiset(plan_mix(skewed(spark), seed=1)) != plan


@pytest.mark.parametrize(
    "weights, share, expected",
    [
        ({"a": 1, None: 3}, 0.5, [20, 0, 60]),
        ({"a": 9, "b": 1}, 1, [20, 140, 0]),
        ({"a": 1, "b": 1}, 9, [20, 200, 0]),
    ],
)
def test_targets_with_named_weights_and_infeasible_budgets(
    spark, weights, share, expected
):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 100), (None, 50)], "source string, source_size long"
    )
    targets = {
        row.source: row.target
        for row in compute_source_targets(
            sources_df, weights, share, max_epochs=2
        ).collect()
    }
    assert [targets[name] for name in ("a", "b", None)] == expected


def test_many_sources_are_weighted_and_capped_without_single_partition_exchange(
    as_if_large, capsys
):
    rng = random.Random(3)
    sizes = {
        name: int(rng.paretovariate(0.8)) - 1
        for name in [None, *(f"site{i}" for i in range(3000))]
    }
    sources_df = as_if_large.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets_df = compute_source_targets(sources_df, (5, 2, 1), share=1, max_epochs=3)
    targets_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_capped_targets(sizes)
    )


def test_mix_upsamples_documents_and_truncates_last_copy_at_word_boundary(spark):
    docs = make_docs_df(
        spark, [" one\ttwo  three\n", "1 2 3 4 5 6 7", None], sources=["a", "b", "b"]
    )
    mixed_df = mix_sources(docs, {"a": 4, "b": 1})
    assert to_multiset(mixed_df) == {
        (0, " one\ttwo  three\n", "a", 16): 2,
        (0, " one\ttwo", "a", 8): 1,
        (1, "1 2", "b", 3): 1,
    }


def test_duplicate_rows_are_counted_separately(as_if_large):
    mixed_df = mix_sources(
        make_docs_df(as_if_large, ["a b"] * 30, ids=[7] * 30), share=0.75
    )
    assert sum(len(split_words(row["text"])) for row in to_records(mixed_df)) == 45


def test_report_meets_targets_to_nearest_word(spark, sample_tables):
    totals = (
        mix_report(spark, sample_tables)
        .groupBy("source", "target")
        .agg(F.sum("size"), F.sum("taken"))
        .collect()
    )
    targets = reference_capped_targets({name: size for name, _, size, _ in totals})
    for name, target, _, taken in totals:
        assert target == pytest.approx(targets[name]) and abs(taken - target) <= 0.5
