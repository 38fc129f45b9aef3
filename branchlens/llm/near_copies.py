"""Near-deduplication by SimHash, after Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).

If fingerprints are split into d + 2 segments, any two within Hamming distance d match on at least two segments. Each
pair of segments is therefore used as a blocking key in a self-join, and candidate pairs are then verified by distance.
Oversized blocks are not joined. They are split recursively on their remaining bits, which also loses no matches.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from branchlens.functions.sql import to_columns
from branchlens.llm.documents import (
    TEXT_OR_EMPTY,
    read_documents,
    row_key,
    filter_kept_rows,
)
from branchlens.llm.shuffles import join_salted
from branchlens.operators.graph import connected_components
from branchlens.operators.joins import join_lookup, join_skewed_summary, union_all
from branchlens.operators.ranking import first_per_group
from branchlens.sources.scratch import stage

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bitwise majority of the XXH64 hashes of its shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            shifted_words = (
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
            hashes = np.fromiter(
                map(
                    xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
                ),
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py() or b"") for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = 256
) -> DataFrame:
    """Return all ``(low, high)`` pairs within ``max_distance`` bits. The input must be staged and unique on ``fingerprint``.

    ``crowd`` is the maximum block size. Larger blocks are split further, which bounds the comparisons per fingerprint
    in each block. It does not affect the result.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("The distance must lie between 0 and 16 bits.")
    # This lower bound guarantees that an oversized block has enough unmasked bits left to split into segments.
    crowd = max(crowd, 4 << max_distance)
    block_keys = ["mask", "value"]
    pending, masks, pair_dfs = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        child_masks = F.create_map(
            *(
                F.lit(item)
                for mask in masks
                for item in (np.int64(mask), _build_block_masks(mask, max_distance))
            )
        )
        blocks = pending.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        blocks = (blocks.distinct() if len(masks) > 1 else blocks).selectExpr(
            "*", "fingerprint & mask AS value"
        )
        block_sizes = blocks.groupBy(*block_keys).count().filter("count > 1")
        candidates = stage(
            join_lookup(blocks, stage(block_sizes, "blocks"), block_keys), "shared"
        )
        small_blocks = candidates.filter(f"count <= {crowd}")
        joined = small_blocks.selectExpr(*block_keys, "fingerprint AS low").join(
            small_blocks.selectExpr(*block_keys, "fingerprint AS high"), block_keys
        )
        pair_dfs.append(
            joined.filter(
                f"low < high AND bit_count(low ^ high) <= {max_distance}"
            ).select("low", "high")
        )
        pending = candidates.filter(f"count > {crowd}")
        # The size of this collect is bounded by max_distance, regardless of data volume.
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    return union_all(*pair_dfs).distinct()


def _build_block_masks(mask: int, max_distance: int) -> np.ndarray:
    """Split the bits outside ``mask`` into segments and return ``mask`` combined with each pair of segments."""
    bits = np.int64(1) << np.arange(64)
    segments = [
        np.bitwise_or.reduce(segment)
        for segment in np.array_split(bits[bits & mask == 0], max_distance + 2)
    ]
    return np.array([mask | left | right for left, right in combinations(segments, 2)])


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 256
) -> DataFrame:
    """Assign each row to a connected component, linking fingerprints that are at most ``max_distance`` bits apart.

    Returns ``row_key``, ``doc_id``, ``fingerprint`` (a signed long), ``component`` (the component's minimum fingerprint)
    and ``component_id`` (its minimum id; null only if all ids are null). Texts with no words have fingerprint 0 and are
    linked like any other. Duplicate rows are preserved, and sharing an id does not link rows. Fingerprints are
    deduplicated before the search, so exact duplicates are never expanded into pairs.
    """
    fingerprint = simhash(F.expr(TEXT_OR_EMPTY), shingle_words).alias("fingerprint")
    doc_fingerprints = stage(
        docs.select(row_key(docs), "doc_id", fingerprint), "fingerprints"
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            *to_columns("min(doc_id) AS first_id")
        ),
        "distinct",
    )
    pairs = stage(
        find_hamming_pairs(distinct_fingerprints, max_distance, crowd), "pairs"
    )
    edges = pairs.selectExpr("explode(array(low, high)) AS node", "low AS link")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    members = join_lookup(distinct_fingerprints, components, "fingerprint", "left")
    members = stage(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        *to_columns("min(first_id) AS component_id")
    )
    labeled_members = join_salted(
        members.drop("first_id"), component_ids, "component", salt_by="fingerprint"
    )
    return join_salted(
        doc_fingerprints, labeled_members, "fingerprint", salt_by="row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row per ``group_near_copies`` component: the lowest id, with ties broken by row key."""
    groups = stage(group_near_copies(docs, shingle_words, max_distance), "groups")
    representatives = first_per_group(
        groups, ["component"], ["doc_id NULLS LAST", "row_key"]
    ).selectExpr("row_key", "1 AS first")
    keep_flags = join_skewed_summary(
        groups, representatives, ["row_key"], "left"
    ).selectExpr("row_key", "first IS NOT NULL AS kept")
    return filter_kept_rows(docs, keep_flags)


def near_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash (three-word shingles) and its component's minimum id (Hamming distance <= 2)."""
    groups = group_near_copies(read_documents(spark, source))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
