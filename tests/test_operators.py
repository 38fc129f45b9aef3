"""Compare the generic operators with brute-force results, on inputs that exercise their distributed code paths."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from branchlens.operators import graph
from branchlens.operators.graph import (
    build_ancestor_chains,
    connected_components,
    compute_hop_distances,
)
from branchlens.operators.ranking import OrderedGroups
from tests.support import to_multiset, index_by


def make_df(spark, columns, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), columns.split())
    )


@pytest.fixture(scope="module")
def fine_grained(spark):
    """Return a session with many small partitions, so that groups span partitions as they would on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def readings():
    """Return skewed rows whose hot key has a run of null values longer than one partition."""
    rng = Random(5)
    keys = [("hot", 1)] * 12 + [("hot", None), (None, None), ("a", 1), ("z", 2)]
    return [
        (*rng.choice(keys), n, None if 300 < n < 700 or rng.random() < 0.3 else n)
        for n in range(1000)
    ]


@pytest.fixture(scope="module")
def ordered(fine_grained, readings):
    return OrderedGroups(
        make_df(fine_grained, "kind part tick value", readings),
        ["kind", "part"],
        ["tick DESC"],
    )


def test_rows_are_numbered_across_partitions(ordered, readings):
    row_numbers = Counter()
    kind_counts = Counter(kind for kind, *_ in readings)
    expected = {}
    for kind, part, tick, _ in reversed(readings):
        row_numbers[kind, part] += 1
        expected[tick] = (row_numbers[kind, part], kind_counts[kind])
    actual = index_by("tick", ordered.numbered("place", {"of_kind": ["kind"]}))
    assert {
        tick: (row["place"], row["of_kind"]) for tick, row in actual.items()
    } == expected


def test_previous_non_null_value_propagates_across_partitions(ordered, readings):
    last_non_null, expected = {}, {}
    for kind, part, tick, value in reversed(readings):
        expected[tick] = last_non_null.get((kind, part))
        if value is not None:
            last_non_null[kind, part] = value
    actual = index_by("tick", ordered.with_previous("value", "previous"))
    assert {tick: row["previous"] for tick, row in actual.items()} == expected


def search(memberships, origins):
    """Return each reachable node's distance and the smallest origin at that distance, using breadth-first search."""
    nodes_by_link = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
    visited = {origin: (0, origin) for origin in origins}
    while True:
        candidates = [
            (neighbor, (visited[node][0] + 1, visited[node][1]))
            for node, link in memberships
            if node in visited
            for neighbor in nodes_by_link[link] - visited.keys()
        ]
        if not candidates:
            return visited
        visited |= {
            node: next(group)[1]
            for node, group in groupby(
                sorted(candidates), key=lambda candidate: candidate[0]
            )
        }


def test_connected_components_on_paths_cycles_and_cliques(spark):
    rng = Random(9)
    cycle_nodes = rng.sample(range(100, 160), 60)
    memberships = [
        *(
            (node + offset, f"sorted {node}")
            for node in range(-20, 20)
            for offset in (0, 1)
        ),
        *(
            (cycle_nodes[i - offset], f"ring {i}")
            for i in range(60)
            for offset in (0, 1)
        ),
        *((node, "crowd") for node in range(200, 260)),
        *(
            (rng.randrange(250, 400), f"random {rng.randrange(100)}")
            for _ in range(150)
        ),
    ]
    component_ids = {}
    for node in sorted({node for node, _ in memberships}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(search(memberships, [node]), node)
    result_df = connected_components(make_df(spark, "node link", memberships))
    assert to_multiset(result_df) == Counter(
        (node, component_id)
        for node, component_id in component_ids.items()
        if component_id < node
    )


def test_hop_distances_break_ties_by_smallest_origin(spark):
    rng = Random(2)
    memberships = [(rng.randrange(120), rng.randrange(90)) for _ in range(200)]
    origins = [5, 6, 7, 50, 51, 90, 999]
    result_df = compute_hop_distances(
        make_df(spark, "node link", memberships),
        make_df(spark, "node", [(node,) for node in origins]),
    )
    assert to_multiset(result_df) == Counter(
        (node, *nearest) for node, nearest in search(memberships, origins).items()
    )


def test_each_hop_reads_only_remaining_reachable_rows(spark):
    chain = [(node + offset, node) for node in range(8) for offset in (0, 1)]
    unreachable = [(node, node // 2) for node in range(1000, 3000)]
    with patch.object(graph, "stage", wraps=graph.stage) as stage_spy:
        result_df = compute_hop_distances(
            make_df(spark, "node link", chain + unreachable),
            make_df(spark, "node", [(0,)]),
        )
    assert to_multiset(result_df) == Counter(
        (node, *nearest) for node, nearest in search(chain + unreachable, [0]).items()
    )
    remaining_counts = [
        df.count()
        for (df, label), _ in stage_spy.call_args_list
        if label in ("reachable", "hop")
    ]
    assert remaining_counts == [16, *range(15, 0, -2)]


def test_ancestor_chains_stop_at_root_or_after_one_cycle(spark):
    linear_edges = [(node, node + 1 if node < 20 else None) for node in range(21)]
    cyclic_edges = [(100, 101), (101, 102), (102, 103), (103, 101)]
    chains = index_by(
        "node",
        build_ancestor_chains(
            make_df(spark, "node parent", linear_edges + cyclic_edges)
        ),
    )
    assert (chains[0]["chain"], chains[0]["looped"]) == (list(range(21)), False)
    assert (chains[100]["chain"], chains[100]["looped"]) == ([100, 101, 102, 103], True)
    assert chains[103]["chain"] == [103, 101, 102]
