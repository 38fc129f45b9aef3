"""Exact deduplication by Grace hashing.

Records are partitioned by content hash and spilled to shared storage. Buckets that fit in memory are deduplicated with
an open-addressing hash table that compares full contents, so hash collisions never merge different texts. Oversized
buckets are recursively repartitioned with a different hash and spilled again until every bucket fits.

Each pass first pre-aggregates the duplicates within a task into one record. This reduces skew from heavily duplicated
texts, which no hash function could split, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from branchlens.functions.sql import to_columns, literal
from branchlens.llm.documents import (
    TEXT_OR_EMPTY,
    read_documents,
    row_key,
    filter_kept_rows,
    rebatch_by_bytes,
)
from branchlens.llm.shuffles import get_shuffle_partitions, spill
from branchlens.operators.joins import join_lookup
from branchlens.sources.scratch import stage

# Matches any whitespace run other than a single space. Skipping single spaces avoids most of the string copying.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Hash table memory overhead per record, in addition to one copy of each distinct content.
_RECORD_OVERHEAD_BYTES = 256

_BATCH_BYTES = 1 << 20

# A record represents ``copies`` rows. ``keeper`` is the record to retain among them, and ``keep_id`` is its document ID.
_RECORD_COLUMNS = ["record", "keep_id", "keeper", "copies", "content"]
_TOTALS_FIELDS = [
    ("record", pa.int64()),
    ("keep_id", pa.int64()),
    ("keeper", pa.int64()),
    ("copies", pa.int64()),
]
_ORIGIN_FIELDS = [("doc_id", pa.int64()), ("row_key", pa.string())]
_RESOLVED_SCHEMA = pa.schema([*_TOTALS_FIELDS, ("text_sha256", pa.string())])


@dataclass(slots=True)
class DuplicateGroup:
    """Records with identical content. ``best`` is the sort key of the row to keep: ID (nulls last), then record."""

    content: bytes
    best: tuple[bool, int | None, int] | None = None
    copies: int = 0
    members: list[tuple] = field(default_factory=list)

    @property
    def totals(self) -> tuple[int | None, int, int]:
        return self.best[1], self.best[2], self.copies


class ContentHashTable:
    """Open-addressing hash table of duplicate groups, with linear probing and a maximum load factor of 0.5."""

    def __init__(self, hash_of: Callable[[bytes], int] = xxh3_64_intdigest) -> None:
        self.groups: list[DuplicateGroup] = []
        self.bytes = 0
        self._hash_of = hash_of
        self._slots: list[DuplicateGroup | None] = [None] * 8

    def add(
        self,
        member: tuple,
        keep_id: int | None,
        keep_record_id: int,
        copies: int,
        content: bytes,
    ) -> None:
        slot = self._slot_of(content)
        if self._slots[slot] is None:
            self._slots[slot] = DuplicateGroup(content)
            self.groups.append(self._slots[slot])
            self.bytes += len(content)
        group = self._slots[slot]
        sort_key = (keep_id is None, keep_id, keep_record_id)
        group.best = min(group.best or sort_key, sort_key)
        group.copies += copies
        group.members.append(member)
        self.bytes += _RECORD_OVERHEAD_BYTES
        if 2 * len(self.groups) > len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for group in self.groups:
                self._slots[self._slot_of(group.content)] = group

    def _slot_of(self, content: bytes) -> int:
        """Return the slot that holds ``content``, or the empty slot where it should be inserted."""
        slot = self._hash_of(content) % len(self._slots)
        while self._slots[slot] is not None and self._slots[slot].content != content:
            slot = (slot + 1) % len(self._slots)
        return slot


def group_exact_copies(docs: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """Assign each row to a group of exact duplicates, after collapsing runs of ASCII whitespace to a single space.

    Columns: ``row_key``, ``doc_id``, ``keep_id`` (the group's smallest ID; null only if all are null), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the normalized text. Null and empty texts form one group. Exactly one
    row per group is kept, even if rows or IDs are duplicated. ``table_bytes`` limits the hash table memory per task,
    excluding its longest text, and does not affect the result.
    """
    if table_bytes < 16 * _RECORD_OVERHEAD_BYTES:
        raise ValueError(f"A table needs at least {16 * _RECORD_OVERHEAD_BYTES} bytes.")
    content = F.expr(
        f"binary(regexp_replace({TEXT_OR_EMPTY}, {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    ).alias("content")
    record_id = F.monotonically_increasing_id().alias("record")
    normalized_df = docs.select(
        F.col("doc_id").cast("long"), row_key(docs), content, record_id
    )
    records = normalized_df.selectExpr(
        "*", "doc_id AS keep_id", "record AS keeper", "1L AS copies"
    )
    groups_df = _resolve(records, _ORIGIN_FIELDS, table_bytes, depth=0)
    return groups_df.selectExpr(
        "row_key",
        "doc_id",
        "keep_id",
        "copies AS group_size",
        "record = keeper AS kept",
        "text_sha256",
    )


def _resolve(
    records: DataFrame, carried: list[tuple], table_bytes: int, depth: int
) -> DataFrame:
    """Annotate each record with its duplicate group's totals and digest. ``carried`` lists the passthrough fields."""
    passthrough_columns = [name for name, _ in carried]
    partial_schema = pa.schema(
        [*_TOTALS_FIELDS, ("content", pa.binary()), ("leader", pa.int64()), *carried]
    )
    spilled_df = spill(
        records.select(*_RECORD_COLUMNS, *passthrough_columns)
        .mapInArrow(
            lambda batches: _pre_aggregate_duplicates(
                batches, table_bytes, partial_schema
            ),
            from_arrow_schema(partial_schema),
        )
        .selectExpr(
            "*", f"xxhash64({depth}, content) AS hash", "length(content) AS bytes"
        ),
        "records",
    )
    leaders_df = spilled_df.where("record = leader")
    # Use enough buckets that the average one is at most half full and the load is balanced across tasks.
    total_bytes = (
        leaders_df.agg(*to_columns(f"sum(bytes + {_RECORD_OVERHEAD_BYTES})")).first()[0]
        or 0
    )
    num_buckets = max(
        2 * total_bytes // table_bytes, 16 * get_shuffle_partitions(records)
    )
    leaders_df = leaders_df.selectExpr("*", f"pmod(hash, {num_buckets}) AS bucket")
    oversized_df = stage(
        _estimate_bucket_bytes(leaders_df).where(f"load > {table_bytes}"), "oversized"
    )

    within_limit_df = join_lookup(
        leaders_df, oversized_df, "bucket", "left_anti"
    ).select("bucket", *_RECORD_COLUMNS)
    totals_df = within_limit_df.groupBy("bucket").applyInArrow(
        _resolve_bucket, from_arrow_schema(_RESOLVED_SCHEMA)
    )
    if overflow_bytes := oversized_df.agg(F.sum("load")).first()[0]:
        overflow_df = join_lookup(
            leaders_df, oversized_df, "bucket", "left_semi"
        ).repartition(2 * overflow_bytes // table_bytes, "record")
        totals_df = totals_df.unionByName(
            _resolve(overflow_df, [], table_bytes, depth + 1)
        )
    # Each leader represents at most one hash table's worth of records, so this join has no hot keys.
    leader_totals_df = totals_df.withColumnRenamed("record", "leader")
    return (
        spilled_df.select("record", "leader", *passthrough_columns)
        .join(leader_totals_df, "leader")
        .drop("leader")
    )


def _estimate_bucket_bytes(leaders_df: DataFrame) -> DataFrame:
    """Estimate each bucket's hash table size in bytes, excluding its longest text, which cannot be split."""
    hash_stats_df = leaders_df.groupBy("bucket", "hash").agg(
        *to_columns("max(bytes) AS bytes", "count(*) AS records")
    )
    return hash_stats_df.groupBy("bucket").agg(
        *to_columns(
            f"sum(bytes + {_RECORD_OVERHEAD_BYTES} * records) - max(bytes) AS load"
        )
    )


def _build_hash_tables(
    batches: Iterator[pa.RecordBatch], table_bytes: float
) -> Iterator[ContentHashTable]:
    """Yield size-bounded hash tables of the records. Each group member is a record ID plus its passthrough values."""
    table, max_content_bytes = ContentHashTable(), 0
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "content"):
        for record_id, keep_id, keep_record_id, copies, content, *passthrough in zip(
            *batch.to_pydict().values(), strict=True
        ):
            table.add(
                (record_id, *passthrough), keep_id, keep_record_id, copies, content
            )
            max_content_bytes = max(max_content_bytes, len(content))
            if table.bytes - max_content_bytes > table_bytes:
                yield table
                table, max_content_bytes = ContentHashTable(), 0
    yield table


def _pre_aggregate_duplicates(
    batches: Iterator[pa.RecordBatch], table_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Map each record to a leader record with the same content. Only leaders carry the content and partial totals."""
    for table in _build_hash_tables(batches, table_bytes):
        rows = []
        for group in table.groups:
            (leader_id, *passthrough), *duplicates = group.members
            rows.append(
                (leader_id, *group.totals, group.content, leader_id, *passthrough)
            )
            rows += [
                (record_id, None, None, None, None, leader_id, *passthrough)
                for record_id, *passthrough in duplicates
            ]
        yield from _to_record_batches(rows, schema)


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the final group totals and content digest for every record in one bucket."""
    (table,) = _build_hash_tables(
        (batch.select(_RECORD_COLUMNS) for batch in batches), float("inf")
    )
    rows = []
    for group in table.groups:
        group_summary = *group.totals, sha256(group.content).hexdigest()
        rows += [(record_id, *group_summary) for (record_id,) in group.members]
    yield from _to_record_batches(rows, _RESOLVED_SCHEMA)


def _to_record_batches(
    rows: list[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 1024):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``group_exact_copies`` flags as kept, unmodified."""
    return filter_kept_rows(docs, group_exact_copies(docs, table_bytes))


def exact_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and the ID of the document that is kept."""
    return group_exact_copies(read_documents(spark, source)).drop("row_key")
