"""Stupid backoff scoring, following Brants et al., "Large Language Models in Machine Translation" (2007).

For each order, texts are exploded into n-grams, which are aggregated into a hash-partitioned count table and then joined
back to it. The counts give a score for each word, and the scores are summed per document.

Texts are processed in *blocks* of a few megabytes, each pre-aggregated to one row per distinct n-gram. An n-gram
therefore has at most one row per block regardless of its frequency, which avoids hot join keys. A block's n-grams are
shuffled as one list per partition and exploded after the shuffle. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from branchlens.functions.sql import to_columns
from branchlens.llm.documents import (
    id_and_text_columns,
    read_documents,
    split_words,
    rebatch_by_bytes,
)
from branchlens.llm.shuffles import get_shuffle_partitions, spill
from branchlens.operators.joins import union_all

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 4 << 20

_BLOCKS_SCHEMA = "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary, n_words long"
_NGRAM_LISTS_SCHEMA = (
    "partition int, block long, first int, ngrams array<long>, counts array<int>"
)
_SCORES_SCHEMA = "doc_id long, n_words long, n_unknown long, n_backoffs long, word_scores array<double>"
_JOINED_COUNTS_SCHEMA = "block long, numbers binary, elsewhere binary"

# Avoid another shuffle: both sides of the join are already co-partitioned, though on only one of the join keys.
_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values as byte planes (all first bytes, then all second bytes, etc.) so small numbers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack_byte_planes(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.copy().view(dtype).ravel()


class WordBlock:
    """The decoded words of one row of the blocks table. Its n-grams are split into ``partitions`` equal hash ranges."""

    def __init__(self, row: pa.RecordBatch | pa.Table, partitions: int) -> None:
        self.number = row["block"][0]
        self.doc_ids = row["doc_ids"][0].values
        self.partitions = partitions
        self.lengths = row["lengths"][0].values.to_numpy()
        self.hashes = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)[
            _unpack_byte_planes(row["words"][0], np.int32)
        ]
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)

    def lists(self, ngram_size: int) -> pa.RecordBatch:
        """Return the distinct n-grams and their counts per partition. ``first`` is the index of each list's first n-gram."""
        ngrams, counts = np.unique_counts(self._ngrams(ngram_size)[1])
        partition_ids = ((ngrams >> 32) * self.partitions >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1)).astype(np.int32)
        offsets = np.append(starts, len(ngrams))
        return pa.record_batch(
            {
                "partition": partition_ids[starts],
                "block": pa.repeat(self.number, len(starts)),
                "first": starts,
                "ngrams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def counts(
        self, ngram_size: int, joined_counts: pa.Table, leave_one_out: bool
    ) -> np.ndarray:
        """Return the model's count of the n-gram ending at each word, given the ``joined_counts`` from outside this block.

        With ``leave_one_out``, the model also includes this block, except for the word's own document.
        """
        positions, hashes = self._ngrams(ngram_size)
        ngram_ids = np.unique_inverse(hashes).inverse_indices
        matched = joined_counts.filter(pc.equal(joined_counts["size"], ngram_size))
        totals = np.bincount(ngram_ids) * leave_one_out
        counts = np.zeros_like(self.owners)
        for id_deltas, external_counts in zip(
            matched["numbers"], matched["elsewhere"], strict=True
        ):
            totals[
                _unpack_byte_planes(id_deltas, np.int32).cumsum()
            ] += _unpack_byte_planes(external_counts, np.int64)
        counts[positions] = totals[ngram_ids]
        if leave_one_out:
            sorted_keys = np.sort(ngram_ids << 32 | positions)
            positions = sorted_keys & 0xFFFFFFFF
            in_doc_counts = np.diff(
                np.flatnonzero(
                    np.diff(
                        sorted_keys - positions + self.owners[positions],
                        prepend=-1,
                        append=-1,
                    )
                )
            )
            counts[positions] -= in_doc_counts.repeat(in_doc_counts)
        return counts

    def _ngrams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of the n-grams that do not cross a document boundary."""
        end_doc_indices = self.owners[ngram_size - 1 :]
        hashes = self.hashes
        positions = (
            np.flatnonzero(end_doc_indices == self.owners[: len(end_doc_indices)])
            + ngram_size
            - 1
        )
        for _ in range(ngram_size - 1):
            hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER + self.hashes
        return positions, hashes[positions]


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize the documents as numbered blocks, with words dictionary-encoded against a vocabulary of word hashes."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            words = words.cast(pa.binary()).dictionary_encode()
            vocabulary = np.fromiter(
                map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets)],
                    "vocabulary": [vocabulary.tobytes()],
                    "words": [_pack_byte_planes(words.indices.to_numpy())],
                    "n_words": [len(words)],
                }
            )

    blocks = docs.select(*id_and_text_columns()).mapInArrow(
        encode_blocks, _BLOCKS_SCHEMA
    )
    return spill(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _explode_ngrams(blocks: DataFrame, ngram_size: int, partitions: int) -> DataFrame:
    """Return one row per block and distinct ``ngram``, with its ``count`` in that block, partitioned by n-gram hash."""

    def list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                WordBlock(batch.slice(i, 1), partitions).lists(ngram_size)
                for i in range(len(batch))
            )

    ngram_lists = blocks.mapInArrow(list_ngrams, _NGRAM_LISTS_SCHEMA).repartitionById(
        partitions, "partition"
    )
    exploded = ngram_lists.selectExpr("*", "posexplode(ngrams) AS (entry, ngram)")
    return exploded.selectExpr(
        "partition", "ngram", "block", "first", "entry", "counts[entry] AS count"
    )


def _build_count_table(ngrams: DataFrame) -> DataFrame:
    """Aggregate each n-gram's ``total`` count and the number of ``lists`` that contain it."""
    return ngrams.groupBy("partition", "ngram").agg(
        *to_columns("sum(count) AS total", "count(block, first) AS lists")
    )


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Build an unpruned model of a corpus: the ``total`` count of every ``ngram`` of each ``size`` up to ``order``.

    The result can be saved as a regular table and passed to ``score_documents`` as ``counts``. Duplicate rows are
    counted separately.
    """
    blocks = _build_blocks(corpus, block_bytes)
    partitions = get_shuffle_partitions(corpus)
    tables = {
        size: _build_count_table(_explode_ngrams(blocks, size, partitions))
        for size in range(1, order + 1)
    }
    return union_all(
        *(
            table.selectExpr(f"{size} AS size", "ngram", "total")
            for size, table in tables.items()
        )
    )


def _join_counts(
    blocks: DataFrame, ngram_size: int, counts: DataFrame | None, partitions: int
) -> DataFrame:
    """Join exploded n-grams to the count table for their size to get each one's count outside its block (``elsewhere``).

    Without ``counts``, the table is aggregated from the same exploded rows. The aggregation reads all of their columns
    so that both sides of the join reuse one shuffle. N-grams in only one list are then dropped from the table, since
    each block can compute its own counts.
    """
    ngrams = _explode_ngrams(blocks, ngram_size, partitions)
    if counts is None:
        count_table = (
            _build_count_table(ngrams).filter("lists > 1").hint("shuffle_hash")
        )
        external_count_expr = "total - count"
    else:
        partition_expr = f"int(((ngram >>> 32) * {partitions}) >> 32) AS partition"
        count_table = counts.filter(f"size = {ngram_size}").selectExpr(
            partition_expr, "ngram", "total"
        )
        external_count_expr = "total"
    joined = ngrams.join(count_table, ["partition", "ngram"])
    return joined.selectExpr(
        "block", "first + entry AS number", f"{external_count_expr} AS elsewhere"
    )


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack joined rows by block, delta-encoding the n-gram ids, before shuffling them back to their blocks."""
    for batch in batches:
        sort_indices = np.argsort(batch["block"].to_numpy(), kind="stable")
        block_ids, ngram_ids, external_counts = (
            column.to_numpy()[sort_indices] for column in batch.columns
        )
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        yield pa.record_batch(
            {
                "block": block_ids[starts],
                "numbers": [
                    _pack_byte_planes(np.diff(ids, prepend=np.int32(0)))
                    for ids in np.split(ngram_ids, starts[1:])
                ],
                "elsewhere": list(
                    map(_pack_byte_planes, np.split(external_counts, starts[1:]))
                ),
            }
        )


def _score_block(
    block: WordBlock,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    counts = block.counts(1, joined_counts, leave_one_out)
    is_unknown = counts == 0
    relative_freqs = (
        np.maximum(counts, 1)
        / np.maximum(corpus_words - leave_one_out * block.lengths, 1)[block.owners]
    )
    offsets = np.append(0, block.lengths.cumsum())
    matched_order = 1 - is_unknown
    for ngram_size in range(2, order + 1):
        context_counts = np.roll(counts, 1)
        counts = block.counts(ngram_size, joined_counts, leave_one_out)
        np.divide(counts, context_counts, out=relative_freqs, where=counts > 0)
        matched_order += counts > 0
    backoffs = (
        np.minimum(np.arange(len(counts)) - offsets[block.owners] + 1, order)
        - matched_order
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_unknown": np.bincount(
                block.owners, is_unknown, len(block.lengths)
            ).astype(np.int64),
            "n_backoffs": np.bincount(
                block.owners, backoffs, len(block.lengths)
            ).astype(np.int64),
            "word_scores": pa.ListArray.from_arrays(
                offsets, np.log10(relative_freqs) + backoffs * log10(backoff)
            ),
        }
    )


def score_words(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = _BLOCK_BYTES,
    partition_words: int = 1 << 23,
) -> DataFrame:
    """Score each word with stupid backoff, using precomputed ``counts`` or leave-one-out counts from all *other* rows.

    Text is split on ASCII whitespace with A-Z lowercased. A word's score is the count of the longest known n-gram ending
    at that word, divided by the count of its context, and multiplied by ``backoff`` for each longer n-gram that is
    unseen. An out-of-vocabulary word gets a count of 1 and one additional backoff.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs`` and ``word_scores`` (log10). A null text has no words.
    Duplicate rows are treated as separate documents, so they contribute to each other's counts. ``block_bytes`` and
    ``partition_words`` limit per-task memory, apart from the task's longest text, and do not affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )
    blocks = _build_blocks(docs, block_bytes)
    leave_one_out = counts is None
    scored_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    corpus_words = (
        scored_words
        if leave_one_out
        else counts.filter("size = 1").agg(F.sum("total")).first()[0] or 0
    )
    partitions = max(get_shuffle_partitions(docs), scored_words // partition_words)

    def lookup_counts(ngram_size: int) -> DataFrame:
        packed = _join_counts(blocks, ngram_size, counts, partitions).mapInArrow(
            _pack_by_block, _JOINED_COUNTS_SCHEMA
        )
        return spill(
            packed.withColumn("size", F.lit(ngram_size)), "found", _JOIN_SETTINGS
        )

    def score_group(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            WordBlock(row, partitions),
            block_counts,
            order,
            backoff,
            corpus_words,
            leave_one_out,
        )

    # Process one order at a time, highest first, so that only one order's n-grams are on disk at once.
    joined_counts = union_all(*map(lookup_counts, range(order, 0, -1)))
    return (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    counts: DataFrame | None = None,
    **settings: float,
) -> DataFrame:
    """Sum ``score_words`` per document, using a reference ``corpus``, precomputed ``counts`` or leave-one-out counts.

    ``word_scores`` is replaced by its sum, ``log10_score``, and by ``perplexity``, which is lower for more typical text.
    A text with no words has a score of 0 and a null perplexity.
    """
    if corpus is not None and counts is not None:
        raise ValueError("Give a corpus or its counts, not both.")
    if corpus is not None:
        counts = spill(count_ngrams(corpus, order), "counts")
    total_score_expr = (
        "aggregate(word_scores, 0D, (total, score) -> total + score) AS log10_score"
    )
    doc_scores = score_words(docs, counts, order, **settings).selectExpr(
        "* EXCEPT (word_scores)", total_score_expr
    )
    return doc_scores.selectExpr(
        "*", "power(10, try_divide(-log10_score, n_words)) AS perplexity"
    )


def backoff_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's leave-one-out trigram score, using the counts from all other documents."""
    return score_documents(read_documents(spark, source))
