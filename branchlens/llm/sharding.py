"""Sharding by jump consistent hashing, using only built-in Spark functions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). It needs no hash ring or
lookup table, and scaling from n to m shards moves only a fraction 1 - n/m of the rows, all of them to the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.llm.documents import TEXT_OR_EMPTY, columns_except, read_documents
from branchlens.operators.joins import join_staged
from branchlens.sources.scratch import resolve_output_folder

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key takes about ln(num_shards) jumps, or 22 for the largest int. No 64-bit key is expected to reach this limit.
_MAX_JUMPS = 128


def jump_hash(key: str, num_shards: int) -> Column:
    """Return the zero-based shard for the 64-bit SQL expression ``key``, or null if the key is null.

    The generator state is a decimal because long multiplication raises on overflow in ANSI mode instead of wrapping.
    """
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive int, not {num_shards}."
        )
    next_state = (
        f"CAST((walk.state * {_LCG_MULTIPLIER}BD + 1) % {1 << 64}BD AS DECIMAL(20))"
    )
    next_shard = f"CAST((walk.next + 1) * ({1 << 31}D / ({next_state} DIV {1 << 33} + 1)) AS BIGINT)"
    initial_state = (
        f"CAST(pmod(CAST({key} AS DECIMAL(20)), {1 << 64}BD) AS DECIMAL(20))"
    )
    return F.expr(
        f"""
        aggregate(
            sequence(1, {min(num_shards, _MAX_JUMPS)}),
            named_struct('state', {initial_state}, 'shard', 0L, 'next', 0L),
            (walk, jump) -> IF(
                walk.next < {num_shards}, named_struct('state', {next_state}, 'shard', walk.next, 'next', {next_shard}), walk),
            walk -> CASE
                WHEN walk.next >= {num_shards} THEN CAST(walk.shard AS INT)
                WHEN walk.next < {num_shards} THEN raise_error('A key did not settle on a shard.') END)"""
    )


def assign_shard(num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard, which depends only on the SQL expression ``key`` and the number of shards.

    Rows with equal keys map to the same shard, as do all rows with a null key.
    """
    return jump_hash(f"xxhash64({key})", num_shards)


def find_rows_to_move(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their current ``shard`` and target ``grown_shard``."""
    sharded_df = docs.withColumns(
        {
            "shard": assign_shard(num_shards, key),
            "grown_shard": assign_shard(new_num_shards, key),
        }
    )
    return sharded_df.filter("shard <> grown_shard")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write ``docs`` to ``shard=N`` partitions under the new directory ``path`` and read them back with ``read_shards``.

    Each shard is sorted by key hash and then text hash, which gives a reproducible pseudo-random order. Large shards
    are written by multiple tasks. Existing ``shard`` and ``slot`` columns are replaced, and empty shards have no
    directory.
    """
    sharded_df = docs.select(
        *columns_except(docs, "shard", "slot"),
        assign_shard(num_shards, key).alias("shard"),
    )
    sort_cols = [F.col("shard"), F.expr(f"xxhash64({key})"), F.xxhash64("text")]
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path, partitionBy="shard")
    return read_shards(docs.sparkSession, path, sharded_df.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a sharded dataset with each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    An empty table has no files to infer a schema from, so reading it requires a ``schema`` that includes ``shard``.
    """
    stored_df = spark.read.load(path, "parquet", schema)
    file_metadata = stored_df.metadataColumn("_metadata")
    rows = stored_df.select(
        F.struct(*columns_except(stored_df, "shard")).alias("row"),
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("line"),
    )
    # Sort by length first: file names start with the writer's task number, which can exceed its zero padding.
    window_spec = "PARTITION BY shard ORDER BY length(file), file"
    file_row_counts = rows.groupBy("shard", "file").count()
    file_offsets = file_row_counts.selectExpr(
        "shard", "file", f"sum(count) OVER ({window_spec}) - count AS start"
    )
    return join_staged(rows, file_offsets, ["shard", "file"]).selectExpr(
        "row.*", "shard", "start + line AS slot"
    )


def shard_report(
    spark: SparkSession, source: str, num_shards: int = 24, output: str | None = None
) -> DataFrame:
    """Shard all documents by id, then report each one's location in the written files and its shard if one is added."""
    written_df = write_shards(
        read_documents(spark, source),
        f"{resolve_output_folder(spark, output)}/shards",
        num_shards,
    )
    return written_df.select(
        "doc_id",
        F.expr(f"octet_length({TEXT_OR_EMPTY}) + 8L").alias("size"),
        F.expr(f"crc32({TEXT_OR_EMPTY})").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(num_shards + 1).alias("grown_shard"),
    )
