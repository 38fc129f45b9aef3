"""Graph algorithms implemented as iterative joins. Each iteration is staged, and each loop runs to convergence.

Graphs are represented as *memberships* ``(node, link)``: all nodes that share a link are neighbours. Pairwise edges
are never materialized, so a link shared by a million nodes takes only a million rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns
from branchlens.operators.joins import join_lookup, join_skewed_summary, filter_by_keys
from branchlens.sources.scratch import new_scratch_folder, stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to a smaller one; ``component`` is the smallest such node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Edges point from ``node`` to a ``lower`` node, the edge count never grows, and long paths
    shrink geometrically.
    """
    min_node_per_link = memberships.groupBy("link").agg(
        *to_columns("min(node) AS lower")
    )
    star_edges = join_skewed_summary(memberships, min_node_per_link, ["link"]).filter(
        "lower < node"
    )
    edges = stage(star_edges.selectExpr("node", "lower").distinct(), "edges")
    while True:
        min_neighbours = stage(_find_min_neighbours(edges), "lowest")
        if min_neighbours.filter("unsettled").isEmpty():
            return min_neighbours.selectExpr("node", "lowest AS component")
        edges = stage(_small_star(_large_star(edges, min_neighbours)), "edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one. A node has converged if that is its only neighbour."""
    return (
        edges.selectExpr("stack(2, node, lower, lower, node) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            *to_columns(
                "min(neighbour) AS lowest",
                "min(neighbour) < max(neighbour) AS unsettled",
            )
        )
        .filter("lowest < node")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = join_lookup(
        edges, min_neighbours.selectExpr("node AS lower", "lowest"), "lower", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, lower) AS lower")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(*to_columns("min(lower) AS lowest"))
    joined_df = join_skewed_summary(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def compute_hop_distances(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for each node reachable from ``origins``, breaking ties by the smallest origin.

    Runs a breadth-first search within the components that contain an origin. Each hop drops the visited nodes and links,
    so it reads only the unvisited part of the graph. All levels are written under one path and read back as one table.
    """
    spark = memberships.sparkSession
    levels_path = new_scratch_folder(memberships.sparkSession, "levels")
    remaining = stage(_filter_reachable(memberships, origins), "reachable")
    frontier = origins.selectExpr("node", "0 AS hops", "node AS origin")
    reader = spark.read.schema(frontier.schema).option("recursiveFileLookup", True)
    for hops in count(1):
        frontier.write.parquet(f"{levels_path}/{hops}")
        frontier = reader.parquet(f"{levels_path}/{hops}")
        if remaining.isEmpty():
            return reader.parquet(levels_path)
        links = (
            join_lookup(remaining, frontier, "node")
            .groupBy("link")
            .agg(*to_columns("min(origin) AS origin"))
        )
        unvisited = stage(
            join_skewed_summary(
                join_lookup(remaining, frontier, "node", "left_anti"),
                links,
                ["link"],
                "left",
            ),
            "hop",
        )
        remaining = unvisited.filter("origin IS NULL").drop("origin")
        reached = unvisited.filter("origin IS NOT NULL")
        frontier = reached.groupBy("node").agg(
            *to_columns(f"{hops} AS hops", "min(origin) AS origin")
        )


def _filter_reachable(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Filter memberships to the connected components that contain an origin."""
    components = connected_components(memberships)

    def with_component(df: DataFrame) -> DataFrame:
        joined_df = join_lookup(df, components, "node", "left")
        return joined_df.selectExpr(
            *df.columns, "coalesce(component, node) AS component"
        )

    return filter_by_keys(
        with_component(memberships), with_component(origins), ["component"]
    ).drop("component")


def build_ancestor_chains(parents: DataFrame) -> DataFrame:
    """Given ``(node, parent)`` rows, return each node's ``chain`` (itself, then its ancestors) and whether it ends in a cycle.

    Uses pointer jumping: each iteration appends the next ancestor's chain, doubling the length covered.
    """
    chains = parents.selectExpr("node", "array(node) AS chain", "parent")
    while not chains.filter("NOT array_contains(chain, parent)").isEmpty():
        parent_chains = chains.selectExpr(
            "node AS parent", "chain AS chain_above", "parent AS parent_above"
        )
        extended_chains = chains.join(parent_chains, "parent", "left").selectExpr(
            "node",
            "coalesce(array_union(chain, chain_above), chain) AS chain",
            "parent_above AS parent",
        )
        chains = stage(extended_chains, "chains")
    return chains.selectExpr("node", "chain", "parent IS NOT NULL AS looped")
