"""Exact Jaccard similarity self-join of documents on their word shingles.

Sets are banded by size and split into tiles, and only tile pairs that pass the size filter are compared. Within a pair,
popcounts of hashed bitmaps give an upper bound on each overlap, following Sandes, Teodoro and Melo, "Bitmap Filter:
Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020). The remaining candidates are verified by
intersecting sorted arrays.

The size filter alone would leave a constant fraction of all pairs to verify. Sets are therefore first blocked into
candidate groups (the ``neighbourhood`` column) using the pigeonhole keys from ``JaccardThreshold.slice_keys``. No match
can span two groups, so each is tiled independently. Most sets have no candidates, and their shingles are never shuffled.
No step introduces false negatives, and document pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from branchlens.functions.sql import to_columns
from branchlens.llm.documents import (
    id_and_text_columns,
    read_documents,
    with_computed_columns,
)
from branchlens.llm.shingle_sets import (
    JaccardThreshold,
    build_bitmaps,
    diff_from_majority,
    compute_set_distances,
    build_shingle_sets,
)
from branchlens.llm.shuffles import join_salted, spill
from branchlens.operators.graph import connected_components
from branchlens.operators.joins import join_lookup, join_skewed_summary, filter_by_keys
from branchlens.operators.ranking import OrderedGroups, first_per_group
from branchlens.sources.scratch import stage

_BATCH_BYTES = 1 << 20

# Maximum number of shingles per tile, unless a single set exceeds it.
_TILE_SHINGLES = 1 << 20

_SKETCH_SCHEMA = "n_shingles long, digest binary, slices array<struct<band: long, keys: array<long>, spare: int>>"
_LINKS_SCHEMA = "node long, link long, partners long"


def _build_sketches(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each row a ``node`` id and replace its text with its shingle set's size, digest and per-band keys."""
    sketch_type = to_arrow_type(StructType.fromDDL(_SKETCH_SCHEMA))

    def build_sketch(shingles: np.ndarray) -> tuple:
        slices = [
            (band, *threshold.slice_keys(shingles, band))
            for band in threshold.bands(len(shingles))
        ]
        return len(shingles), xxh3_128_digest(shingles), slices

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        return pa.array(
            list(map(build_sketch, build_shingle_sets(batch, shingle_words))),
            sketch_type,
        ).flatten()

    sketches = with_computed_columns(
        texts, "text", sketch_batch, _SKETCH_SCHEMA, _BATCH_BYTES, consume=True
    )
    return spill(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _find_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return the candidate group (``neighbourhood``) of each ``node`` that may have a match.

    Matching sets share more than ``spare`` keys, so each set can drop that many of its most frequent keys and a pair
    stays connected by its rarest shared key. This prevents a widely quoted passage from merging many texts into one group.
    """
    keys = sets.selectExpr("node", "inline(slices)").selectExpr(
        "node", "band", "spare", "explode(keys) AS key"
    )
    key_counts = spill(keys.groupBy("key").count().where("count > 1"), "holders")
    shared_keys = join_salted(
        stage(filter_by_keys(keys, key_counts, ["key"], exact=False), "keys"),
        key_counts,
        "key",
        salt_by="node",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY node, band ORDER BY count DESC, key) AS place"
    )
    edges = spill(
        shared_keys.selectExpr("*", rank_expr)
        .where("place > spare")
        .selectExpr("node", "key AS link"),
        "ties",
    )
    components = connected_components(edges).selectExpr(
        "node", "component AS neighbourhood"
    )
    return components.union(
        components.selectExpr("neighbourhood AS node", "neighbourhood").distinct()
    )


def _tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Split each size band of each candidate group into tiles, in ascending order of set size."""
    ranked = OrderedGroups(
        members, ["neighbourhood", "band"], ["n_shingles", "node"]
    ).numbered("place")
    tile_number_expr = f"(place - 1) DIV greatest(least({_TILE_SHINGLES} DIV band, {tile_sets}), 1) AS number"
    tile_expr = f"struct(neighbourhood, band, {tile_number_expr}) AS tile"
    return stage(
        ranked.selectExpr(
            tile_expr, "node", "digest", "locator", "n_shingles", "copies"
        ),
        "tiles",
    )


def _build_tile_pairs(tiles: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ``(low, high)`` tile pairs that pass the size filter, with one row per ``tile`` in the pair."""
    size_ranges = tiles.groupBy("tile").agg(
        *to_columns("min(n_shingles) AS smallest", "max(n_shingles) AS largest")
    )
    low = size_ranges.selectExpr("tile.neighbourhood", "tile AS low", "largest")
    high = size_ranges.selectExpr("tile.neighbourhood", "tile AS high", "smallest")
    pairs = low.join(high, "neighbourhood").where(
        f"low <= high AND 100 * largest >= {threshold.percent} * smallest"
    )
    return pairs.selectExpr(
        "low", "high", "explode(IF(low = high, array(low), array(low, high))) AS tile"
    )


def _compute_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the candidates' ``shingles`` by ``digest``. Rereading these few texts is cheaper than storing every set."""

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(batch, shingle_words)
        return [
            pa.array(map(xxh3_128_digest, sets), pa.binary()),
            pa.array(sets, pa.list_(pa.int64())),
        ]

    candidate_texts = filter_by_keys(
        texts.select("locator", "text"), candidates, ["locator"]
    ).select("text")
    sets = with_computed_columns(
        candidate_texts,
        "text",
        shingle_batch,
        "digest binary, shingles array<long>",
        _BATCH_BYTES,
        consume=True,
    )
    return first_per_group(sets, ["digest"], ["digest"])


def _compare_tiles(tile_pair: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Find the matches within one tile or between two tiles.

    Individual pairs are not emitted. Each matched ``node`` gets its count of matching documents in this tile pair
    (``partners``) and the root of its local connected component (``link``).
    """
    nodes, copies, is_high = (
        tile_pair[column].to_numpy() for column in ("node", "copies", "is_high")
    )
    sets = [shingles.values.to_numpy() for shingles in tile_pair["shingles"]]
    sizes = np.fromiter(map(len, sets), np.int64)
    bitmaps = build_bitmaps(sets)
    diffs = diff_from_majority(sets)
    match_counts = np.zeros_like(copies)
    roots = np.arange(len(sets))
    high_indices = np.flatnonzero(is_high)
    for i in np.flatnonzero(~is_high):
        candidates = high_indices if len(high_indices) else np.arange(i)
        max_distances = threshold.max_distance(sizes[i] + sizes[candidates])
        lower_bounds = np.bitwise_count(bitmaps[i] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (
            np.maximum(lower_bounds, abs(sizes[i] - sizes[candidates])) <= max_distances
        )
        if may_match.any():
            candidates = candidates[may_match]
            matches = candidates[
                compute_set_distances(diffs[i], [diffs[j] for j in candidates])
                <= max_distances[may_match]
            ]
            match_counts[i] += copies[matches].sum()
            match_counts[matches] += copies[i]
            roots[np.isin(roots, roots[matches])] = roots[i]
    return pa.table(
        {"node": nodes, "link": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def jaccard_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_sets: int = 256
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each row is represented by its set of distinct shingles, identified by 64-bit hashes. Text is split on ASCII
    whitespace with A-Z lowercased, and a text with too few words forms a single shingle. Two rows match if the
    intersection of their sets is at least ``percent`` percent of the union. ``n_links`` is the number of other rows that
    a row matches. ``component_id`` is the smallest id in its connected component, including its own, and is null only
    if all of those ids are null.

    A null text or a text with no words matches nothing, and long texts are never truncated. Duplicate rows are preserved
    and match each other, but sharing an id does not make rows match. Other columns are ignored.

    Identical sets are deduplicated before comparison. Distinct sets that are all similar to each other still need
    pairwise comparison to get their counts, and each task compares at most ``2 * tile_sets`` of them at a time.
    ``tile_sets`` does not affect the result.
    """
    if shingle_words < 1 or tile_sets < 1:
        raise ValueError(
            "A shingle needs at least one word, and a tile at least one set."
        )
    threshold = JaccardThreshold(percent)
    texts = docs.select(*id_and_text_columns()).selectExpr(
        "*", "xxhash64(doc_id, text) AS locator"
    )
    sketches = _build_sketches(texts, shingle_words, threshold)
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    representatives = by_digest.agg(
        *to_columns(
            "min(node) AS node", "count(*) AS copies", "min(doc_id) AS first_id"
        )
    )
    distinct_sets = spill(sketches.join(representatives.drop("digest"), "node"), "sets")

    set_metadata = distinct_sets.selectExpr(
        "node", "digest", "locator", "n_shingles", "copies", "slices[0].band AS band"
    )
    tiles = _tiles(
        stage(
            set_metadata.join(_find_candidate_groups(distinct_sets), "node"),
            "neighbours",
        ),
        tile_sets,
    )
    joined = tiles.join(_compute_shingles(texts, tiles, shingle_words), "digest").join(
        _build_tile_pairs(tiles, threshold), "tile"
    )
    tile_pairs = joined.selectExpr(
        "low", "high", "node", "copies", "shingles", "tile <> low AS is_high"
    )
    links = tile_pairs.groupBy("low", "high").applyInArrow(
        lambda tile_pair: _compare_tiles(tile_pair, threshold), _LINKS_SCHEMA
    )
    components = _assign_components(distinct_sets, spill(links, "links"))
    return join_salted(
        sketches.drop("slices"), components, "digest", salt_by="node", how="left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` per ``digest``, for the sets that have duplicates or matches."""
    match_counts = links.groupBy("node").agg(*to_columns("sum(partners) AS partners"))
    matched = join_skewed_summary(
        sets.select("node", "digest", "copies", "first_id"),
        match_counts,
        ["node"],
        "left",
    )
    matched = matched.selectExpr(
        "*", "copies - 1 + coalesce(partners, 0) AS n_links"
    ).where("n_links > 0")
    members = join_lookup(
        matched, connected_components(links.select("node", "link")), "node", "left"
    )
    members = stage(
        members.withColumn("component", F.coalesce("component", "node")), "members"
    )
    component_ids = members.groupBy("component").agg(
        *to_columns("min(first_id) AS component_id")
    )
    return join_salted(members, component_ids, "component", salt_by="node").select(
        "digest", "component_id", "n_links"
    )


def jaccard_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's cluster and match count, using three-word shingles and a 90% similarity threshold."""
    return jaccard_classes(read_documents(spark, source), shingle_words=3, percent=90)
