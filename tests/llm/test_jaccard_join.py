import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchlens.llm import jaccard_join
from branchlens.llm.jaccard_join import jaccard_classes, jaccard_report
from branchlens.llm.shingle_sets import (
    JaccardThreshold,
    build_bitmaps,
    diff_from_majority,
    compute_set_distances,
    build_shingle_sets,
)
from branchlens.statements import statement
from tests.llm.corpus import (
    make_docs_df,
    ascii_lower,
    prose,
    run_reference_sql,
    read_texts,
    split_words,
)
from tests.support import to_multiset, index_by


def reference_shingles(text, width):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def reference_clusters(ids, texts, width, percent):
    """Compute the expected cluster rows by brute-force all-pairs Jaccard comparison."""
    shingle_sets = [reference_shingles(text, width) for text in texts]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= percent * len(left | right)
        }
        - {i}
        for i, left in enumerate(shingle_sets)
    ]
    rows = Counter()
    for i, doc_id in enumerate(ids):
        visited = frontier = {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - visited:
            visited = visited | frontier
        component_id = min(
            (ids[j] for j in visited if ids[j] is not None), default=None
        )
        rows[doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])] += 1
    return rows


def make_mutated_texts(seed, n_words, count):
    """Generate near-duplicate texts, each derived from an earlier one by replacing, inserting or deleting a few words."""
    rng = random.Random(seed)
    variants = [prose(seed, n_words).split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        position = rng.choice([len(words), rng.randint(0, len(words))])
        max_edit_size = max(n_words // 15, 1)
        words[max(position - rng.randint(0, max_edit_size), 0) : position] = prose(
            rng.random(), rng.randint(0, max_edit_size)
        ).split()
        variants.append(words)
    return list(map(" ".join, variants))


@given(st.integers(), st.integers(1, 400), st.sampled_from([30, 80, 90, 100]))
@settings(max_examples=150, deadline=None, database=None)
def test_pruning_bounds_have_no_false_negatives(seed, n_words, percent):
    texts = make_mutated_texts(seed, n_words, 6)
    threshold = JaccardThreshold(percent)
    (query, *candidates), shingle_sets = (
        reference_shingles(text, 3) for text in texts
    ), build_shingle_sets(pa.array(texts), 3)
    bitmaps = build_bitmaps(shingle_sets)
    diffs = diff_from_majority(shingle_sets)
    assert list(compute_set_distances(diffs[0], diffs[1:])) == [
        len(query ^ candidate) for candidate in candidates
    ]
    for i, candidate in enumerate(candidates, start=1):
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[i]).sum() <= len(query ^ candidate)
        is_match = 100 * len(query & candidate) >= percent * len(query | candidate)
        assert is_match == (
            len(query ^ candidate)
            <= threshold.max_distance(len(query) + len(candidate))
        )
        if is_match:
            band = threshold.bands(max(len(query), len(candidate)))[0]
            (query_keys, slack), (candidate_keys, _) = (
                threshold.slice_keys(shingle_sets[j], band) for j in (0, i)
            )
            assert (
                band in threshold.bands(min(len(query), len(candidate)))
                and sum(query_keys == candidate_keys) > slack
            )


def test_bitmap_filter_prunes_texts_with_half_overlap():
    texts = [f"{prose(0, 300)} {prose(seed, 300)}" for seed in range(1, 60)]
    bitmaps = build_bitmaps(build_shingle_sets(pa.array(texts), 3))
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1:]).sum(
        axis=1
    ).min() > JaccardThreshold(90).max_distance(1200)


@pytest.mark.parametrize(
    ("width", "percent", "tile_sets"), [(3, 90, 4), (5, 80, 256), (1, 50, 16)]
)
def test_clusters_and_link_counts_match_brute_force(
    as_if_large, width, percent, tile_sets
):
    variants = [
        text
        for seed, n_words in enumerate([2, 9, 25, 60, 200])
        for text in make_mutated_texts(seed, n_words, 40)
    ]
    texts = [
        *variants,
        *variants[::9],
        None,
        "",
        " ",
        "É a",
        "é A",
        "é\ta",
        "the same row",
        "the same row",
    ]
    ids = [None if i % 31 == 5 else 150 - i for i in range(len(texts) - 2)] + [7, 7]
    clusters_df = jaccard_classes(
        make_docs_df(as_if_large, texts, ids), width, percent, tile_sets
    )
    assert to_multiset(clusters_df) == reference_clusters(ids, texts, width, percent)


def test_pairs_at_exact_threshold_cluster_transitively(spark):
    texts = [
        " ".join(map(str, range(n_shingles + 2))) for n_shingles in (100, 90, 81, 72)
    ]
    assert set(
        to_multiset(jaccard_classes(make_docs_df(spark, texts, [4, 3, 2, 1]), 3, 90))
    ) == {
        (4, 100, 2, 1),
        (3, 90, 2, 2),
        (2, 81, 2, 1),
        (1, 72, 1, 0),
    }


def test_exact_duplicates_and_shared_boilerplate_skip_pairwise_comparison(
    spark, monkeypatch
):
    input_counts = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda sets_df, size: input_counts.append(sets_df.count())
        or original_tiles(sets_df, size),
    )
    texts = [f"{prose(0, 150)} {prose(seed, 150)}" for seed in range(1, 1001)]
    clusters_df = jaccard_classes(
        make_docs_df(spark, [*texts, *[texts[0]] * 999, f"{texts[0]} again"]), 3, 90
    )
    assert to_multiset(clusters_df.selectExpr("component_id = 0", "n_links")) == {
        (True, 1000): 1001,
        (False, 0): 999,
    }
    assert input_counts == [2]


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(statement("jaccard_report"), sample_tables)
    texts = read_texts(sample_tables)
    assert any(
        reference_shingles(texts[doc_id], 3)
        != reference_shingles(texts[row["component_id"]], 3)
        for doc_id, row in expected.items()
    )
    assert index_by("doc_id", jaccard_report(spark, sample_tables)) == expected
