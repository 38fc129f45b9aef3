import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from branchlens.llm.sharding import (
    jump_hash,
    read_shards,
    find_rows_to_move,
    shard_report,
    write_shards,
)
from tests.llm.corpus import make_docs_df, read_texts
from tests.support import to_multiset, index_by


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in [*keys, None]], "key long")
    expected = {
        (key, *(reference_jump_hash(key, count) for count in shard_counts)): 1
        for key in keys
    }
    assert to_multiset(
        keys_df.select("key", *(jump_hash("key", count) for count in shard_counts))
    ) == expected | {(None,) * 6: 1}


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    move_counts = to_multiset(
        find_rows_to_move(spark.range(20_000).toDF("doc_id"), 8, 10).select(
            "shard", "grown_shard"
        )
    )
    assert set(move_counts) == {
        (old_shard, new_shard) for old_shard in range(8) for new_shard in (8, 9)
    }
    assert all(
        count == pytest.approx(20_000 / 80, rel=0.25) for count in move_counts.values()
    )


def test_slot_is_row_position_across_shard_files(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        make_docs_df(session, [f"text {doc_id}" for doc_id in range(400)]), output, 2
    )
    rows = index_by("doc_id", read_shards(session, output))
    for shard in range(2):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        stored_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert len(files) > 2
        assert [
            (rows[doc_id]["shard"], rows[doc_id]["slot"]) for doc_id in stored_ids
        ] == [(shard, n) for n in range(len(stored_ids))]


def test_reads_empty_table_with_explicit_schema(spark, output):
    written_df = write_shards(make_docs_df(spark, []), output, 2)
    assert read_shards(spark, output, written_df.drop("slot").schema).collect() == []


def test_report_covers_every_document(spark, sample_tables):
    rows = index_by("doc_id", shard_report(spark, sample_tables))
    texts = read_texts(sample_tables)
    expected = {
        doc_id: (len(text.encode()) + 8, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"], row["law"])
        for doc_id, row in rows.items()
    } == expected
    shard_sizes = Counter(row["shard"] for row in rows.values())
    contiguous_slots = {
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    }
    assert {(row["shard"], row["slot"]) for row in rows.values()} == contiguous_slots
    assert {
        row["grown_shard"]
        for row in rows.values()
        if row["grown_shard"] != row["shard"]
    } == {24}
