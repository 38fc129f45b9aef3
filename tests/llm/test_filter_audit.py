import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchlens.llm.filter_audit import (
    audit_filters,
    filter_interaction_report,
    evaluate_filters,
    build_posting_lists,
)
from branchlens.llm.posting_lists import difference, union
from branchlens.statements import statement
from tests.llm.corpus import connect_corpus_duckdb, make_docs_df
from tests.support import assert_same_rows, to_multiset, to_records

POSTINGS = st.sets(st.integers(-5, 120)).map(sorted) | st.builds(
    range, st.integers(0, 90), st.just(100)
).map(list)


class AccessCountingList(list):
    """A list that counts calls to ``__getitem__``."""

    looks = 0

    def __getitem__(self, index):
        self.looks += 1
        return super().__getitem__(index)


@given(st.lists(POSTINGS, max_size=6), POSTINGS)
@settings(max_examples=300, deadline=None, database=None)
def test_posting_list_merges_match_set_operations(posting_lists, ids):
    all_ids = set().union(*posting_lists)
    assert union(posting_lists) == sorted(all_ids)
    assert difference(ids, union(posting_lists)) == sorted(set(ids) - all_ids)


def test_merges_skip_long_runs_with_galloping_search():
    long_list = AccessCountingList(range(0, 200_000, 2))
    assert len(union([long_list, [1001], [150_000]])) == 100_001
    assert len(difference(long_list, [1001, 150_000])) == 99_999
    assert difference([1001, 150_000], long_list) == [1001]
    assert long_list.looks < 300


def replay_filter_permutations(rows, filters):
    """Apply every permutation of the filters to each part and return the expected audit rows as a multiset."""
    steps, shapley = [], Counter()
    for part in {row["part"] for row in rows}:
        part_rows = [row for row in rows if row["part"] == part]
        for order in permutations(filters):
            remaining = part_rows
            for step, name in enumerate(order, start=1):
                failing, removed = (
                    [row for row in subset if row[name]]
                    for subset in (part_rows, remaining)
                )
                remaining = [row for row in remaining if not row[name]]
                unique_fails = sum(
                    not any(row[other] for other in filters if other != name)
                    for row in failing
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    unique_fails,
                )
                steps.append(
                    (
                        part,
                        ",".join(order),
                        step,
                        name,
                        *counts,
                        sum(bool(row["rare"]) for row in removed),
                    )
                )
                shapley[part, name] += len(removed)
    return Counter((*step, shapley[step[0], step[3]]) for step in steps)


@pytest.mark.parametrize(
    ("filters", "range_rows"),
    [(["short"], 1 << 16), (["short", "id", "kept", "never"], 7)],
)
def test_audit_steps_match_brute_force_replay(as_if_large, filters, range_rows):
    rng = random.Random(5)
    rows = [
        {"part": rng.choice(["hot", "hot", "hot", "", None]), "never": False}
        | {
            name: rng.choice([True, False, False, None])
            for name in ("short", "id", "kept", "rare")
        }
        for _ in range(400)
    ]
    audit_df = audit_filters(
        as_if_large.createDataFrame(rows), filters, ["rare"], range_rows
    )
    count_cols = "kept", "removed", "redundant", "unique_fails", "rare_lost", "shapley"
    steps_df = audit_df.selectExpr(
        "part", "array_join(filter_order, ',')", "step", "filter", *count_cols
    )
    assert to_multiset(steps_df) == replay_filter_permutations(rows, filters)


def test_skewed_part_is_split_into_bounded_sorted_lists_across_tasks(spark):
    verdicts_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "'hot' AS part", "id % 5 > 0 AS fails"
    )
    rows = to_records(
        build_posting_lists(verdicts_df, ["fails"], range_rows=64).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    posting_lists = [row["failing"][0] for row in rows]
    assert (
        sum(map(len, posting_lists)) == 4000 and len({row["task"] for row in rows}) == 8
    )
    assert all(len(ids) <= 64 and ids == sorted(set(ids)) for ids in posting_lists)


@pytest.mark.parametrize("filters", ["", "AA", "ABCDEFGH"])
def test_rejects_too_few_too_many_or_duplicate_filters(filters):
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(None, filters)


def test_default_filters_at_boundary_values(as_if_large):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    cases = [
        (1, make_text(200, 200), ""),
        (2, make_text(199, 199), "A"),
        (3, make_text(100, 200), ""),
        (4, make_text(99, 200), "B"),
        (5, "A" + "É" * 49, "A"),
        (6, "A" + "É" * 48, "AC"),
        (7, "a|b", "AD"),
        (8, None, "A"),
        (9, "", "AE"),
        (10, make_text(200, 200) + " ", ""),
        (1, make_text(200, 200), ""),
        (11, make_text(200, 200), "E"),
        (None, "a|b", "ADE"),
        (None, "no id", "A"),
    ]
    ids, texts, _ = map(list, zip(*cases))
    label_rows = [(1, 1, 0), (1, 0, None), (2, None, 1), (None, 1, 1)]
    labels_df = as_if_large.createDataFrame(
        label_rows, "doc_id long, quality int, toxic int"
    )
    rows = to_records(
        evaluate_filters(
            make_docs_df(as_if_large, texts, ids, [None] * len(ids)), labels_df
        )
    )

    failures = Counter(
        (row["doc_id"], "".join(name for name in "ABCDE" if row[name])) for row in rows
    )
    assert failures == Counter((doc_id, failed) for doc_id, _, failed in cases)
    assert [
        [row["doc_id"] for row in rows if row[label]] for label in ("good", "toxic")
    ] == [[1, 1], [2]]
    assert {row["part"] for row in rows} == {""}


def test_report_matches_reference_sql(spark, sample_tables):
    report_df = filter_interaction_report(spark, sample_tables)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(
        report_df,
        connect_corpus_duckdb(sample_tables).sql(
            statement("filter_interaction_report")
        ),
    )
